SELECT shift_date, location, count(*) AS n, min(src_ord) AS first_ord, max(src_ord) AS last_ord
FROM shifts WHERE shift_date IS NOT NULL AND location IS NOT NULL
GROUP BY ALL HAVING n > 1
