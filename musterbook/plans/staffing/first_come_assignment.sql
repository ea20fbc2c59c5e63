SELECT src_ord,
    row_number() OVER (PARTITION BY shift_date, start_min, location_key, task_key
        ORDER BY signed_at, src_ord) AS queue_place,
    queue_place <= slots AS seated, claimed.seated AS seated_by_default
FROM claimed JOIN shift_status USING (shift_date, start_min, location_key, task_key)
