WITH names AS (
    SELECT address, list(who ORDER BY uses DESC, who)[:3] AS top_names
    FROM (SELECT address, who, count(*) AS uses FROM claimed GROUP BY ALL) GROUP BY address
)
SELECT address, count(DISTINCT [email, who, first_name, last_name]) AS persons,
    count(DISTINCT email) AS spellings, count(*) AS signups, top_names
FROM claimed JOIN names USING (address)
GROUP BY ALL HAVING persons > 1
