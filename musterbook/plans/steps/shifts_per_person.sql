SELECT person_id, num_shifts FROM person
