SELECT location_key, moment, count(*) AS slots_on, count(signup_ord) AS filled_on
FROM (
    SELECT *, unnest(range(date_trunc('hour', starts_at), ends_at, INTERVAL 15 MINUTE)) AS moment
    FROM roster
)
WHERE moment >= starts_at
GROUP BY ALL
