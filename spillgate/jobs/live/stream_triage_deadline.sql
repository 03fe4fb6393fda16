SELECT dlq_topic, dlq_partition, dlq_offset,
    min(decided_at AT TIME ZONE 'UTC') FILTER (
        verdict IS NOT NULL AND decided_at BETWEEN ts AND ts + INTERVAL 24 HOUR
    ) AS first_decided_at,
    first_decided_at IS NULL AS overdue
FROM dead_letters LEFT JOIN triage_decisions USING (dlq_topic, dlq_partition, dlq_offset)
GROUP BY dlq_topic, dlq_partition, dlq_offset
