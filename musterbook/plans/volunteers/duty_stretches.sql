WITH span AS (
    SELECT *, max(ends_at) OVER (PARTITION BY email, who, first_name, last_name
        ORDER BY starts_at, src_ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM claimed WHERE ends_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (starts_at > reach + INTERVAL 15 MINUTE) OVER (
        PARTITION BY email, who, first_name, last_name ORDER BY starts_at, src_ord) AS stretch
    FROM span
)
SELECT min(src_ord) AS first_ord, who, min(n.starts_at) AS starts_at, max(n.ends_at) AS ends_at,
    count(*) AS signups,
    list_unique(flatten(list(range(n.starts_at, n.ends_at, INTERVAL 1 MINUTE))))::BIGINT
        AS duty_minutes
FROM numbered n GROUP BY email, who, first_name, last_name, stretch
