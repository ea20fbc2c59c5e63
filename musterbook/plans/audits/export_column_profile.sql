WITH seen AS (
    SELECT column_name, value, count(*) AS uses
    FROM (SELECT * EXCLUDE (src_ord, hours, spots_claimed) FROM signups WHERE who IS NOT NULL)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
    sum(if(value IS NULL, uses, 0))::BIGINT AS null_rows,
    sum(if(regexp_full_match(value, '[ \t-\r]*'), uses, 0))::BIGINT AS blank_rows,
    sum(if(regexp_matches(value, '^[ \t-\r]|[ \t-\r]$') AND regexp_matches(value, '[^ \t-\r]'),
        uses, 0))::BIGINT AS untrimmed_rows,
    count(value) AS distinct_values,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY uses DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(if(value IS NULL, 0, uses)) AS top_rows
FROM seen GROUP BY column_name
