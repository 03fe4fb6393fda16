WITH letters AS {{distinct_letters}}
SELECT dlq_topic, dlq_partition, dlq_offset, msg_key, CASE
    WHEN state = 'decoded' AND number_of_tires IS NULL THEN 'null-number-of-tires-dlq-topic'
    WHEN recorded_type = 'invalid_delivery' THEN 'invalid-delivery-dlq-topic'
    WHEN recorded_stage = 'select-key-processor' THEN 'select-key-processor-dlq-topic'
    ELSE 'default-dlq-topic'
END AS new_topic, if(new_topic = 'default-dlq-topic', 0, -1) AS new_partition
FROM {{decoded_values of letters}}
WHERE dlq_topic = 'default-dlq-topic'
