SELECT src_partition, src_offset, out_topic, ts::DATE AS event_date, out_key, value_hex, error_type
FROM {{distinct_bookings}}
WHERE status <> 'filtered'
