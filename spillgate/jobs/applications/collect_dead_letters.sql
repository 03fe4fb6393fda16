SELECT out_topic AS dlq_topic, coalesce(out_partition, src_partition) AS dlq_partition,
    row_number() OVER (PARTITION BY dlq_topic, dlq_partition ORDER BY src_partition, src_offset) - 1 AS dlq_offset,
    msg_key, value_hex, error_type
FROM {{distinct_bookings}}
WHERE status = 'dead'
