SELECT row_number() OVER (PARTITION BY location
        ORDER BY shift_date, start_min, task, first_name, signup_ord, shift_ord, slot_no)
        AS line_no,
    task, location, shift_date, start_time, end_time, first_name, last_name, shirt_size
FROM roster
