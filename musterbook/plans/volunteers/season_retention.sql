WITH activity AS (
    SELECT *, min(season) OVER own AS cohort, lag(season) OVER own AS season_before
    FROM (SELECT DISTINCT address, season FROM claimed)
    WHERE address IS NOT NULL AND season IS NOT NULL
    WINDOW own AS (PARTITION BY address ORDER BY season)
),
intake AS (SELECT cohort, count(DISTINCT address) AS cohort_size FROM activity GROUP BY cohort)
SELECT cohort, season, count(*) AS active, cohort_size, count(*) / cohort_size AS retention,
    count(*) FILTER (season_before < season - 1) AS back_after_break
FROM activity JOIN intake USING (cohort)
GROUP BY cohort, season, cohort_size
