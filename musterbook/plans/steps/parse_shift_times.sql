SELECT src_ord, shift_date, start_min, end_min FROM claimed
