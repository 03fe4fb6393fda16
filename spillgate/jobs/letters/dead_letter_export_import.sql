SELECT dlq_topic, dlq_partition, dlq_offset, ts, msg_key, hex(msg_value) AS value_hex,
    len(headers)::INT AS header_count,
    if(header_count = 0, '', array_to_string(list_transform(headers, lambda h: concat(h.key, '=' || h.value)), '|'))
        AS header_text
FROM {{distinct_letters}}
