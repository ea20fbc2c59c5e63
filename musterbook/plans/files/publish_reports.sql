SELECT dataset, row_count, '2027/01/01 12:00:00' AS last_updated
FROM (
    SELECT 'signup_log' AS dataset, count(*) AS row_count FROM claimed
    UNION ALL SELECT 'checkin_roster', count(*) FROM slot
    UNION ALL SELECT 'unmatched_signups', count(*) FROM claimed WHERE NOT seated
    UNION ALL SELECT 'coverage_report', count(*) FROM coverage
    UNION ALL SELECT 'shirt_counts', count(DISTINCT shirt_size) FROM claimed
    UNION ALL SELECT 'workload_report', count(*) FROM person
    UNION ALL SELECT 'workload_averages', 1
    UNION ALL SELECT 'contact_list', count(*) FROM contact
)
