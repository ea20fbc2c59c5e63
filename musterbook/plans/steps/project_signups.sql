SELECT * EXCLUDE (src_ord, start_min) FROM logged
