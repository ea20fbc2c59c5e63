WITH horizon AS (
    SELECT *, unnest([60, 30, 14, 7, 0]) AS days_before FROM shift_status WHERE slots > 0
),
reached AS (
    SELECT shift_date, start_min, location_key, task_key, days_before, slots,
        count(*) FILTER (shift_date - signed_at::DATE >= days_before) AS in_time
    FROM horizon LEFT JOIN claimed USING (shift_date, start_min, location_key, task_key)
    GROUP BY ALL
)
SELECT year(shift_date)::INTEGER AS season, location_key, days_before,
    sum(least(slots, in_time))::BIGINT AS filled_slots, sum(slots)::BIGINT AS total_slots,
    sum(least(slots, in_time)) / sum(slots) AS fill_ratio
FROM reached GROUP BY ALL
