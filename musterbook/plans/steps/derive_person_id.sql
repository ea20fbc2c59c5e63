SELECT src_ord, person_id, email, who, first_name, last_name FROM logged
