SELECT row_number() OVER (
        ORDER BY signup_date, signup_time, shift_date, start_min, location, task, first_name,
            src_ord)
        AS position,
    * EXCLUDE (start_min)
FROM logged
