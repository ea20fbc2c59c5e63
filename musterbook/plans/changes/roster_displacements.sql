SELECT src_ord,
    CASE b.seated WHEN true THEN 'seated' WHEN false THEN 'unmatched' ELSE 'absent' END
        AS status_before,
    CASE a.seated WHEN true THEN 'seated' WHEN false THEN 'unmatched' ELSE 'absent' END
        AS status_after,
    src_ord IN (SELECT src_ord FROM usable_change) AS own_change,
    coalesce(a.email, b.email) AS email
FROM claimed b FULL JOIN claimed_after_changes a USING (src_ord)
WHERE status_before <> status_after
