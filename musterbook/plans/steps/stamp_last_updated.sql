SELECT shirt_size, count(DISTINCT person_id) AS shirts, '2027/01/01 12:00:00' AS last_updated
FROM logged WHERE shirt_size IS NOT NULL GROUP BY shirt_size
