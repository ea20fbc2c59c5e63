SELECT count(DISTINCT who) AS unique_volunteers FROM signups
