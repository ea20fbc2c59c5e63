SELECT email, who, first_name, last_name, season, count(*) AS shifts,
    min(shift_date) AS first_day, max(shift_date) AS last_day,
    list_unique(flatten(list(range(starts_at, ends_at, INTERVAL 1 MINUTE)))) / 60 AS confirmed_hours
FROM claimed WHERE seated AND checkin_raw IS NOT NULL AND ends_at IS NOT NULL
GROUP BY email, who, first_name, last_name, season
