WITH paused AS (
    SELECT address, signed_at,
        epoch(signed_at - lag(signed_at) OVER (PARTITION BY address ORDER BY signed_at))
            AS pause
    FROM claimed WHERE address IS NOT NULL AND signed_at IS NOT NULL
)
SELECT address, min(signed_at) AS first_at, max(signed_at) AS last_at, count(*) AS signups
FROM (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY address ORDER BY signed_at) AS visit
    FROM paused
)
GROUP BY address, visit
