SELECT email, who, first_name, last_name, coalesce(sum(hours), 0) AS reported_hours,
    coalesce(sum(hours) FILTER (NOT seated), 0) AS unseated_hours,
    coalesce(sum(duration_hours) FILTER (seated), 0) AS roster_hours,
    count(*) FILTER (abs(hours - duration_hours) > 0.025) AS mismatches
FROM claimed GROUP BY ALL
