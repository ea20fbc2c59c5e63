SELECT person_id, comments FROM person
