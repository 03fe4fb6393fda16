SELECT src_partition, src_offset, msg_key, ts AT TIME ZONE 'UTC' AS ts, hex(msg_value) AS value_hex,
    count(*) OVER same_key AS versions
FROM (SELECT DISTINCT * FROM booking_records WHERE msg_key IS NOT NULL)
WINDOW same_key AS (PARTITION BY src_partition, msg_key)
QUALIFY src_offset = max(src_offset) OVER same_key AND msg_value IS NOT NULL
