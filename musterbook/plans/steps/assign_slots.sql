SELECT shift_ord, slot_no, signup_ord, shift_date, start_min, location, task, who FROM roster
