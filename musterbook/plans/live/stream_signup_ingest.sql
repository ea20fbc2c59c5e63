SELECT src_ord, if(len(faults) = 0, 'clean', 'quarantine') AS sink, faults, location, shift_date,
    start_min, end_min, email, who, first_name, last_name, signup_date, signup_time
FROM (
    SELECT *, list_filter([
        if(location IS NULL, 'unknown_venue', NULL),
        if(shift_date IS NULL, 'bad_date', NULL),
        if(start_min IS NULL, 'bad_start', NULL),
        if(end_min IS NULL, 'bad_end', NULL),
        if(signup_time IS NULL, 'bad_signup_time', NULL)], lambda it: it IS NOT NULL) AS faults
    FROM claimed
)
