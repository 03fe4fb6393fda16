SELECT src_partition, src_offset,
    if(src_offset >= min(src_offset) FILTER (error_type IS NOT NULL) OVER (PARTITION BY src_partition), 2, 1)
        AS run_number,
    out_topic, out_key
FROM {{deliveries_fixed_dlq_stream}}
