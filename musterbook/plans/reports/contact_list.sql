SELECT row_number() OVER (ORDER BY signup_date, signup_time, src_ord) AS position,
    first_name, last_name, signup_date, signup_time, email
FROM contact
