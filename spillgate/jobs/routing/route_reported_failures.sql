SELECT failure_id,
    CASE
        WHEN payload IS NOT NULL AND payload.number_of_tires IS NULL THEN 'value'
        WHEN error_type = 'invalid_delivery' THEN 'error_type'
        WHEN stage = 'select-key-processor' THEN 'stage'
        ELSE 'default'
    END AS matched_rule,
    CASE matched_rule
        WHEN 'value' THEN 'null-number-of-tires-dlq-topic'
        WHEN 'error_type' THEN 'invalid-delivery-dlq-topic'
        WHEN 'stage' THEN 'select-key-processor-dlq-topic'
        ELSE 'default-dlq-topic'
    END AS dlq_topic,
    if(matched_rule = 'default', 0, -1) AS dlq_partition
FROM {{distinct_reports}}
