SELECT *, (rank() OVER (PARTITION BY season, location ORDER BY hours_worked DESC))::INTEGER AS place
FROM (
    SELECT season, location, email, who, first_name, last_name, round(sum(hours), 6) AS hours_worked
    FROM claimed WHERE season IS NOT NULL AND location IS NOT NULL GROUP BY ALL
)
WHERE hours_worked > 0
QUALIFY place <= 10
