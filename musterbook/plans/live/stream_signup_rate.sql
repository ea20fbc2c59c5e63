SELECT location, time_bucket(INTERVAL 6 HOUR, signed_at) - to_hours(back) AS window_start,
    count(*) AS signups, round(coalesce(sum(hours), 0), 6) AS hours_pledged
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM claimed)
WHERE location IS NOT NULL AND signed_at IS NOT NULL
GROUP BY ALL
