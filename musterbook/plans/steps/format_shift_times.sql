SELECT src_ord, start_time, end_time FROM logged
