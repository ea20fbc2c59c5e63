SELECT src_ord, o.start_min AS offer_start_min, o.task_key AS offer_task_key,
    o.start_min - c.start_min AS minutes_moved
FROM claimed c
LEFT JOIN (SELECT * FROM shift_status WHERE open_slots > 0) o USING (shift_date, location_key)
WHERE has_key AND NOT seated
QUALIFY row_number() OVER (
    PARTITION BY src_ord ORDER BY abs(o.start_min - c.start_min), o.start_min, o.task_key) = 1
