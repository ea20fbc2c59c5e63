SELECT nullif(COLUMNS(* EXCLUDE (src_ord))::VARCHAR, '') FROM shifts
