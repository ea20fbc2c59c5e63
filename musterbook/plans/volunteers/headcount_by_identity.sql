SELECT if(grouping(shift_date) = 1, 'All Days', strftime(shift_date, '%Y/%m/%d')) AS day,
    count(*) AS signups, count(DISTINCT person_id) AS persons, count(DISTINCT email) AS emails,
    count(DISTINCT who) AS display_names
FROM logged GROUP BY ROLLUP (shift_date) HAVING day IS NOT NULL
