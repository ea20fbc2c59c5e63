SELECT row_number() OVER (ORDER BY shift_date, start_min, location, task, shift_ord, slot_no)
        AS position,
    shift_ord, slot_no, shift_date, start_min, location, task
FROM slot
