SELECT shift_date, start_min, location_key, task_key, slots, src_ord AS filled_by,
    signed_at AS filled_at
FROM claimed JOIN shift_status USING (shift_date, start_min, location_key, task_key)
QUALIFY slots = row_number() OVER (
    PARTITION BY shift_date, start_min, location_key, task_key ORDER BY src_ord)
