SELECT person_id, email, who, first_name, last_name, signups, first_ord FROM person
