WITH judged AS (
    SELECT *, coalesce(ts + INTERVAL 1 HOUR * retention_hours < '2025-03-03', false) AS expired
    FROM {{distinct_letters}} LEFT JOIN topic_settings ON dlq_topic = topic
)
SELECT dlq_topic, count(*) FILTER (NOT expired) AS kept, count(*) FILTER (expired) AS purged,
    coalesce(sum(octet_length(msg_value)) FILTER (expired), 0)::BIGINT AS purged_bytes,
    min(ts) FILTER (NOT expired) AS oldest_kept_ts
FROM judged
GROUP BY ALL
