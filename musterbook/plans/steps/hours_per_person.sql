SELECT person_id, first_name, last_name, hours_worked FROM person
