WITH site AS (
    SELECT shift_date, start_min, location_key, task_key, count(who) AS taken, count(*) AS shown
    FROM timed WHERE source = 'signups' AND has_key GROUP BY ALL
)
SELECT shift_date, start_min, location_key, task_key, coalesce(taken, 0) AS claimed_rows,
    coalesce(shown - taken, 0) AS placeholder_rows, coalesce(slots, 0) AS catalog_slots,
    CASE WHEN catalog_slots = 0 THEN 'not_in_catalog' WHEN shown IS NULL THEN 'not_on_site'
        WHEN shown > slots THEN 'more_on_site' ELSE 'more_in_catalog' END AS verdict
FROM site FULL JOIN shift_status USING (shift_date, start_min, location_key, task_key)
WHERE shown IS DISTINCT FROM slots
