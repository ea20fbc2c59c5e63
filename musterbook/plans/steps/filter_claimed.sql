SELECT * FROM signups WHERE who IS NOT NULL
