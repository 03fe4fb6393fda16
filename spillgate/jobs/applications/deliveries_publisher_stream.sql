SELECT src_partition, src_offset, out_topic, if(error_type IS NULL, NULL, 0) AS out_partition,
    out_key, value_hex, error_type
FROM {{deliveries_fixed_dlq_stream}}
