WITH member AS (
    SELECT *, count(*) OVER (PARTITION BY first_ord) AS schedule
    FROM (
        SELECT DISTINCT first_ord, shift_date, start_min, location_key, task_key
        FROM claimed JOIN person USING (email, who, first_name, last_name) WHERE has_key
    )
)
SELECT a.first_ord AS person_a, b.first_ord AS person_b, count(*) AS shared_shifts,
    count(*) / (a.schedule + b.schedule - count(*)) AS similarity
FROM member a JOIN member b USING (shift_date, start_min, location_key, task_key)
WHERE a.first_ord < b.first_ord AND a.schedule >= 3 AND b.schedule >= 3
GROUP BY a.first_ord, b.first_ord, a.schedule, b.schedule HAVING count(*) >= 3
