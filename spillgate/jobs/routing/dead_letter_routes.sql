SELECT src_partition, src_offset, msg_key, phase, stage, error_type,
    out_topic AS dlq_topic, coalesce(out_partition, -1) AS dlq_partition
FROM {{booking_rows}}
WHERE status = 'dead'
