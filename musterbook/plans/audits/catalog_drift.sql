WITH sheet AS (
    SELECT shift_date, start_min, location_key, task_key, sum(spots)::BIGINT AS listed
    FROM timed WHERE source = 'sheet' AND has_key AND spots > 0 GROUP BY ALL
),
compared AS (
    SELECT shift_date, start_min, location_key, task_key, coalesce(slots, 0) AS stored_slots,
        coalesce(listed, 0) AS sheet_slots, coalesce(signups, 0) AS signups
    FROM sheet FULL JOIN shift_status USING (shift_date, start_min, location_key, task_key)
)
SELECT shift_date, start_min, location_key, task_key,
    CASE WHEN stored_slots = 0 THEN 'added' WHEN sheet_slots = 0 THEN 'removed' ELSE 'resized' END
        AS drift,
    stored_slots, sheet_slots, signups,
    least(signups, sheet_slots) - least(signups, stored_slots) AS seated_change
FROM compared WHERE stored_slots <> sheet_slots
