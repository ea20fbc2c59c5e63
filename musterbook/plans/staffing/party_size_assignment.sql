SELECT src_ord, asked, greatest(0, least(asked, slots - taken))::INTEGER AS granted,
    if(taken < slots, taken + 1, NULL)::BIGINT AS first_place
FROM (
    SELECT src_ord, slots, if(spots_claimed >= 1, spots_claimed, 1) AS asked,
        sum(asked) OVER (PARTITION BY shift_date, start_min, location_key, task_key ORDER BY seat)
            - asked AS taken
    FROM claimed JOIN shift_status USING (shift_date, start_min, location_key, task_key)
)
