SELECT * FROM shift_status
