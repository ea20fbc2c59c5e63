SELECT shirt_size, count(DISTINCT person_id) AS shirts
FROM logged WHERE shirt_size IS NOT NULL GROUP BY shirt_size
