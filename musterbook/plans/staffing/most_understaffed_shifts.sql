SELECT shift_date, start_min, location_key, task_key,
    (row_number() OVER (venue_day ORDER BY open_slots DESC, start_min, task_key))::INTEGER
        AS need_rank,
    slots, open_slots, open_slots / sum(open_slots) OVER venue_day AS share_of_open
FROM shift_status WHERE open_slots > 0
WINDOW venue_day AS (PARTITION BY shift_date, location_key)
QUALIFY need_rank <= 3
