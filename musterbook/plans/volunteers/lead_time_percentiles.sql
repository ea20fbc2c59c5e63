SELECT role, len(leads) AS signups, list_avg(leads) AS mean_days,
    leads[(len(leads) * 10 + 99) // 100] AS p10_days,
    leads[(len(leads) * 50 + 99) // 100] AS p50_days,
    leads[(len(leads) * 90 + 99) // 100] AS p90_days
FROM (
    SELECT role, list_sort(list((shift_date - signed_at::DATE)::INTEGER)) AS leads
    FROM claimed WHERE task IS NOT NULL AND shift_date IS NOT NULL AND signed_at IS NOT NULL
    GROUP BY role
)
