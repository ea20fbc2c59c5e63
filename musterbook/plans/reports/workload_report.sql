SELECT row_number() OVER (ORDER BY hours_worked DESC, first_ord) AS position,
    first_ord, first_name, last_name, hours_worked, num_shifts, comments
FROM person
