SELECT src_ord, start_min, end_min, duration_hours FROM claimed
