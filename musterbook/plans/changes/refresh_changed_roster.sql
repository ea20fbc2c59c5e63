WITH touched AS (
    SELECT DISTINCT shift_date, start_min, location_key, task_key, true AS hit
    FROM timed SEMI JOIN winning_change USING (src_ord)
    WHERE source IN ('signups', 'merged')
)
SELECT shift_ord, slot_no, c.src_ord AS signup_ord, hit IS NOT NULL AS refreshed
FROM slot
LEFT JOIN touched USING (shift_date, start_min, location_key, task_key)
LEFT JOIN claimed_after_changes c USING (shift_ord, slot_no)
