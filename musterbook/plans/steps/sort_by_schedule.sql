SELECT row_number() OVER (ORDER BY shift_date, start_min, location, task, first_name, src_ord)
        AS position,
    src_ord, shift_date, start_min, location, task, first_name
FROM claimed
