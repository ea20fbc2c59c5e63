SELECT src_ord, signed_at,
    max(signed_at) OVER (ORDER BY src_ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS newest_before,
    date_diff('second', signed_at, newest_before) AS late_seconds
FROM claimed WHERE signed_at IS NOT NULL
QUALIFY late_seconds > 86400
