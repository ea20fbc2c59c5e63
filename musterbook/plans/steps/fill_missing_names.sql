SELECT src_ord, who, first_name, last_name FROM claimed
