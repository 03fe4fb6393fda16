WITH moves AS (
    SELECT failure_id,
        any_value(dest_topic) FILTER (rule_set = 'current') AS old_match,
        any_value(dest_topic) FILTER (rule_set = 'proposed') AS new_match
    FROM {{rule_matches}} WHERE wins
    GROUP BY ALL
)
SELECT coalesce(old_match, 'default-dlq-topic') AS old_topic, coalesce(new_match, 'default-dlq-topic') AS new_topic,
    count(*) AS failures, count(DISTINCT msg_key) AS distinct_keys, sum(coalesce(value_bytes, 0))::BIGINT AS total_bytes
FROM {{distinct_reports}} LEFT JOIN moves USING (failure_id)
GROUP BY ALL
