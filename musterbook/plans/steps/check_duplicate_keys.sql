SELECT shift_date, start_min, location_key, task_key,
    count(*) AS n, min(src_ord) AS first_ord, max(src_ord) AS last_ord
FROM timed WHERE source = 'shifts' AND has_key
GROUP BY ALL HAVING n > 1
