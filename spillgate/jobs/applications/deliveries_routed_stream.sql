SELECT src_partition, src_offset, out_topic, out_partition, out_key, value_hex
FROM {{booking_rows}}
WHERE status <> 'filtered'
