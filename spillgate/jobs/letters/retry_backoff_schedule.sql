WITH due AS (
    SELECT *, ts + INTERVAL 1 HOUR * [3, 6, 12][attempts + 1] AS due_at
    FROM {{distinct_letters}} WHERE recorded_type IN ('sink_timeout', 'lookup_unavailable')
)
SELECT dlq_topic, dlq_partition, dlq_offset, attempts, due_at, if(
    due_at IS NULL OR msg_key IS NULL,
    due_at,
    max(due_at) OVER (PARTITION BY msg_key ORDER BY ts, dlq_topic, dlq_partition, dlq_offset)
) AS release_at
FROM due
