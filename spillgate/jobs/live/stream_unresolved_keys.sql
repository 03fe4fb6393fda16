WITH open_records AS (
    SELECT * FROM {{distinct_bookings}}
    WHERE msg_key <> ''
    QUALIFY bool_and(status = 'dead') OVER (PARTITION BY msg_key ORDER BY ts DESC, src_partition DESC, src_offset DESC)
)
SELECT msg_key, count(*) AS open_failures, min(ts) AS open_since,
    last(error_type ORDER BY ts, src_partition, src_offset) AS last_error_type
FROM open_records
GROUP BY ALL
