SELECT src_ord, last_change_id, * EXCLUDE (src_ord, last_change_id) FROM merged
