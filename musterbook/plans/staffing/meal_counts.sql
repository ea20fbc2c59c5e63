SELECT on_duty::DATE AS meal_date, location_key,
    CASE hour(on_duty) WHEN 12 THEN 'lunch' WHEN 18 THEN 'dinner' ELSE 'breakfast' END AS meal,
    count(DISTINCT [email, who, first_name, last_name]) AS portions
FROM (
    SELECT *, unnest(range(date_trunc('hour', starts_at), ends_at, INTERVAL 1 HOUR)) AS on_duty
    FROM claimed WHERE seated
)
WHERE hour(on_duty) IN (6, 7, 12, 18)
GROUP BY ALL
