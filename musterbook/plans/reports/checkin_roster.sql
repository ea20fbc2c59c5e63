SELECT row_number() OVER (ORDER BY
        r.shift_date, r.start_min, r.location, r.task, r.first_name, signup_ord, shift_ord, slot_no)
        AS position,
    shift_ord, slot_no, signup_ord, event, r.task, description, r.location, quantity, r.shift_date,
    r.start_time, r.end_time, hours, person_id, r.email, r.who, r.first_name, r.last_name,
    spots_claimed, assigners, requester, comment, phone, r.shirt_size, signup_date, signup_time,
    duration_hours, website_updated
FROM roster r LEFT JOIN logged ON src_ord = signup_ord
