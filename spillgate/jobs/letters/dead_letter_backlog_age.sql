WITH decided AS (
    SELECT * FROM triage_decisions WHERE verdict IS NOT NULL AND decided_at <= TIMESTAMPTZ '2025-03-03 00:00:00+00'
)
SELECT dlq_topic,
    CASE WHEN ts > '2025-03-02' THEN 'under_1_day' WHEN ts > '2025-02-24' THEN 'under_7_days' ELSE 'older' END
        AS age_band,
    count(*) AS open_letters, sum(coalesce(octet_length(msg_value), 0))::BIGINT AS open_bytes, min(ts) AS oldest_ts
FROM {{distinct_letters}} ANTI JOIN decided USING (dlq_topic, dlq_partition, dlq_offset)
WHERE ts <= '2025-03-03'
GROUP BY ALL
