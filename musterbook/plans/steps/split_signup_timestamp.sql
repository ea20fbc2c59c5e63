SELECT src_ord, signup_raw, signup_date, signup_time FROM claimed
