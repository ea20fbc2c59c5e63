WITH shirt AS (
    SELECT season, first(location ORDER BY shift_date, start_min, src_ord) AS location,
        first(lower(trim(shirt_size, blanks)) ORDER BY src_ord DESC)
            FILTER (shirt_size IS NOT NULL) AS size
    FROM claimed WHERE has_key GROUP BY email, who, first_name, last_name, season
)
SELECT season, location,
    count(*) FILTER (size = 'xs') AS size_xs,
    count(*) FILTER (size = 's') AS size_s,
    count(*) FILTER (size = 'm') AS size_m,
    count(*) FILTER (size = 'l') AS size_l,
    count(*) FILTER (size = 'xl') AS size_xl,
    count(*) FILTER (size = '2xl') AS size_2xl,
    count(*) FILTER (size = '3xl') AS size_3xl,
    count(*) FILTER (size NOT IN ('xs', 's', 'm', 'l', 'xl', '2xl', '3xl')) AS size_other,
    count(*) FILTER (size IS NULL) AS size_unknown,
    count(*) AS shirts
FROM shirt GROUP BY ALL
