SELECT coalesce(r.season::VARCHAR, 'ALL') AS season,
    coalesce(r.location_key, 'ALL') AS location_key,
    coalesce(r.role, 'ALL') AS role, count(*) AS total_slots, count(signup_ord) AS filled_slots,
    count(signup_ord) / count(*) AS fill_ratio, count(DISTINCT holder) AS volunteers,
    sum(minutes) / 60 AS slot_hours, sum(if(filled, minutes, 0)) / 60 AS filled_hours
FROM (SELECT *, coalesce(date_diff('minute', starts_at, ends_at), 0) AS minutes FROM roster) r
GROUP BY CUBE (r.season, r.location_key, r.role) HAVING count(*) > 0
