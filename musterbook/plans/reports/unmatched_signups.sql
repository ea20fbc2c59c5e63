SELECT src_ord,
    CASE WHEN NOT has_key THEN 'no_key' WHEN slots = 0 THEN 'no_slots' ELSE 'full' END AS reason,
    task, location, shift_date, padded_start AS start_time, email, first_name, last_name
FROM claimed LEFT JOIN shift_status USING (shift_date, start_min, location_key, task_key)
WHERE NOT seated
