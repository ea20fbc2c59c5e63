SELECT shift_date, location, count(signup_ord) AS filled_slots,
    count(*) - count(signup_ord) AS unfilled_slots, count(*) AS total_slots
FROM roster GROUP BY ALL
