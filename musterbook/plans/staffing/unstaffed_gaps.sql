WITH span AS (
    SELECT DISTINCT location_key, task_key, starts_at, ends_at, filled
    FROM roster WHERE ends_at IS NOT NULL
),
piece AS (
    SELECT *, lead(since) OVER (PARTITION BY location_key, task_key ORDER BY since) AS till
    FROM (SELECT DISTINCT location_key, task_key, unnest([starts_at, ends_at]) AS since FROM span)
),
unstaffed AS (
    SELECT location_key, task_key, since, till
    FROM piece JOIN span USING (location_key, task_key)
    WHERE starts_at <= since AND since < ends_at
    GROUP BY ALL HAVING NOT bool_or(filled)
),
opening AS (
    SELECT *, if(since = lag(till) OVER post, NULL, since) AS opens
    FROM unstaffed WINDOW post AS (PARTITION BY location_key, task_key ORDER BY since)
)
SELECT location_key, task_key, gap_start, max(till) AS gap_end,
    date_diff('minute', gap_start, max(till)) AS gap_minutes
FROM (
    SELECT *, max(opens) OVER (PARTITION BY location_key, task_key ORDER BY since) AS gap_start
    FROM opening
)
GROUP BY location_key, task_key, gap_start
