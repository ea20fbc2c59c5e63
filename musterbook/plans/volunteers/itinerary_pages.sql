SELECT email, who, first_name, last_name, season, (line - 1) // 50 + 1 AS page,
    count(shift_ord) AS seated_shifts,
    list({
        'src_ord': src_ord, 'shift_date': raw_date, 'start_time': padded_start,
        'end_time': padded_end, 'location': location, 'task': task, 'seated': seated
    } ORDER BY line) AS itinerary
FROM (
    SELECT *, row_number() OVER (PARTITION BY email, who, first_name, last_name, season
        ORDER BY shift_date, start_min, src_ord) AS line
    FROM claimed WHERE has_key
)
GROUP BY ALL
