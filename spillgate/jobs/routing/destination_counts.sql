SELECT status, out_topic, count(*) AS row_count, sum(coalesce(octet_length(msg_value), 0))::BIGINT AS source_bytes
FROM {{booking_rows}}
GROUP BY ALL
