SELECT DISTINCT ON (dlq_topic, dlq_partition, dlq_offset) dlq_topic, dlq_partition, dlq_offset, msg_key,
    count(*) OVER (PARTITION BY dlq_topic, dlq_partition, dlq_offset) AS newer_records,
    bookings.ts AS first_ts, bookings.src_partition, bookings.src_offset
FROM {{distinct_letters}} AS letters JOIN {{distinct_bookings}} AS bookings USING (msg_key)
WHERE msg_key <> '' AND status = 'accepted' AND bookings.ts > letters.ts
ORDER BY bookings.ts, bookings.src_partition, bookings.src_offset
