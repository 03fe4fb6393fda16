WITH letters AS {{distinct_letters}}
SELECT dlq_topic, dlq_partition, dlq_offset, msg_key, state, delivery_id, truck_id, number_of_tires, destination,
    list_filter(headers, lambda h: h.key = 'dlt-original-topic')[-1].value AS src_topic,
    src_partition, src_offset, recorded_type AS error_type, recorded_stage AS stage,
    list_filter(headers, lambda h: h.key = 'dlt-exception-message')[-1].value AS error_message,
    attempts
FROM {{decoded_values of letters}}
