WITH event AS (
    SELECT *, lead(changed_at) OVER (
        PARTITION BY src_ord ORDER BY changed_at NULLS FIRST, change_id) AS valid_to
    FROM (SELECT * FROM signups UNION ALL BY NAME SELECT * FROM usable_change)
)
SELECT src_ord,
    (row_number() OVER (PARTITION BY src_ord ORDER BY changed_at NULLS FIRST, change_id))::INTEGER
        AS version_no,
    change_id, make_timestamp(epoch_us(changed_at)) AS valid_from,
    make_timestamp(epoch_us(e.valid_to)) AS valid_to, e.valid_to IS NULL AS is_current,
    task, shift_date, start_time, who, email, hours, shirt_size
FROM event e WHERE change_kind IS DISTINCT FROM 'cancel'
