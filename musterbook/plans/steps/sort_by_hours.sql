SELECT row_number() OVER (ORDER BY hours_worked DESC, first_ord) AS position,
    person_id, hours_worked
FROM person
