SELECT email, who, first_name, last_name, (line - 1) // 20 + 1 AS page,
    string_agg(comment, chr(10) ORDER BY line) AS comments
FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY src_ord) AS line
    FROM logged WHERE comment IS NOT NULL
)
GROUP BY ALL
