SELECT min(src_ord) AS first_ord, who, email, shift_date, start_min, location_key, task_key,
    count(*) AS signups, count(shift_ord) AS seated,
    greatest(count(shift_ord) - 1, 0) AS wasted_slots
FROM claimed WHERE has_key
GROUP BY email, who, first_name, last_name, shift_date, start_min, location_key, task_key
HAVING count(*) > 1
