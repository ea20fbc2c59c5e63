SELECT shift_date, location_key, sum(s.filled_slots)::BIGINT AS filled_slots,
    sum(open_slots)::BIGINT AS unfilled_slots, sum(slots)::BIGINT AS total_slots,
    sum(s.waiting)::BIGINT AS waiting, sum(s.filled_slots) / sum(slots) AS fill_ratio
FROM shift_status s WHERE slots > 0 GROUP BY ALL
