SELECT shift_ord, slot_no, signup_ord, first_name FROM roster WHERE filled
