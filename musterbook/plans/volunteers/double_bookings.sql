SELECT a.src_ord, who, a.starts_at, a.ends_at, count(*) AS clashes
FROM claimed a JOIN claimed b USING (email, who, first_name, last_name)
WHERE a.src_ord <> b.src_ord AND a.starts_at < b.ends_at AND b.starts_at < a.ends_at
GROUP BY ALL
