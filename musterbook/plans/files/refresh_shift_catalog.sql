SELECT nullif(COLUMNS(* EXCLUDE (sheet_row)), '') FROM shift_sheet
