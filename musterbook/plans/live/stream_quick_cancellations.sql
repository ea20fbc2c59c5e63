SELECT change_id, src_ord, s.task, s.who, signed_at,
    make_timestamp(epoch_us(changed_at)) AS cancelled_at,
    (epoch_us(changed_at) - epoch_us(signed_at)) // 1000000 AS seconds_held
FROM usable_change JOIN claimed s USING (src_ord)
WHERE change_kind = 'cancel'
    AND epoch_us(changed_at) - epoch_us(signed_at) BETWEEN 0 AND 172800000000
