SELECT src_partition, src_offset, if(status = 'dead', 'default-dlq-topic', out_topic) AS out_topic,
    out_key, value_hex, error_type
FROM {{booking_rows}}
WHERE status <> 'filtered'
