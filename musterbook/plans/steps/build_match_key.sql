SELECT src_ord, shift_date, start_min, location_key, task_key FROM claimed
