WITH wanted AS (
    SELECT failure_id, unnest((SELECT list(DISTINCT rule_set) FROM routing_rules)) AS rule_set
    FROM {{distinct_reports}}
)
SELECT failure_id, rule_set, rule_id, coalesce(dest_topic, 'default-dlq-topic') AS dlq_topic,
    CASE WHEN rule_id IS NULL THEN 0 WHEN dest_partition >= 0 THEN dest_partition ELSE -1 END AS dlq_partition
FROM wanted LEFT JOIN (SELECT * FROM {{rule_matches}} WHERE wins) USING (failure_id, rule_set)
