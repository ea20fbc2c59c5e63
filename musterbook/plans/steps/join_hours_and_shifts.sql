SELECT person_id, hours_worked, num_shifts FROM person
