SELECT email, who, first_name, last_name, count(*) AS signups, count(hours) AS num_shifts,
    round(coalesce(sum(hours), 0), 6) AS hours_worked
FROM claimed_after_changes GROUP BY ALL
