SELECT DISTINCT ON (src_partition, ts, msg_key, msg_value) src_partition, src_offset, ts, msg_key, status
FROM {{booking_rows}}
ORDER BY src_offset
