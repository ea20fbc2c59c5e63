SELECT day, location, filled_slots, unfilled_slots, total_slots FROM coverage
