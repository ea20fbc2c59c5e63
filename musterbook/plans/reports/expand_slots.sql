SELECT row_number() OVER (ORDER BY shift_date, start_min, location, task, shift_ord, slot_no)
        AS position,
    shift_ord, slot_no, task, location, shift_date, padded_start AS start_time,
    padded_end AS end_time, duration_hours, website_updated
FROM slot
