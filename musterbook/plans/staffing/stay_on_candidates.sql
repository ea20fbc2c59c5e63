WITH finisher AS (
    SELECT src_ord, email, shift_date, location_key, end_min
    FROM claimed WHERE seated AND end_min > start_min
    QUALIFY row_number() OVER (PARTITION BY email, who, first_name, last_name, shift_date
        ORDER BY end_min DESC, src_ord) = 1
)
SELECT shift_date, start_min, location_key, task_key,
    (row_number() OVER (PARTITION BY shift_date, start_min, location_key, task_key
        ORDER BY end_min DESC, src_ord))::INTEGER AS candidate_rank,
    src_ord, email, start_min - end_min AS wait_minutes
FROM shift_status JOIN finisher USING (shift_date, location_key)
WHERE open_slots > 0 AND start_min - end_min BETWEEN 0 AND 60
QUALIFY candidate_rank <= 5
