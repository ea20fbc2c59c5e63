SELECT shift_date, location, count(DISTINCT holder) AS unique_volunteers FROM roster GROUP BY ALL
