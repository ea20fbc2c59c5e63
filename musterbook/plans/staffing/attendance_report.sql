SELECT shift_date, location_key, count(*) AS seated, count(*) - count(checkin_raw) AS no_shows,
    (count(*) - count(checkin_raw)) / count(*) AS no_show_rate,
    count(*) FILTER (delay > 600) AS late_arrivals, avg(delay) / 60 AS mean_delay_minutes
FROM (SELECT *, date_diff('second', starts_at, checked_in_at) AS delay FROM claimed WHERE seated)
GROUP BY ALL
