SELECT task, rule_no, location, coalesce(rules_matched, 0) AS rules_matched, count(*) AS signups
FROM signups LEFT JOIN task_venue USING (task)
WHERE who IS NOT NULL AND task IS NOT NULL
GROUP BY ALL
