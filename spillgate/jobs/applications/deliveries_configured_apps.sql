WITH with_policy AS (
    SELECT *, CASE phase
        WHEN 'deserialization' THEN on_deserialization
        WHEN 'processing' THEN on_processing
        WHEN 'production' THEN on_production
    END AS policy
    FROM (SELECT *, unnest((SELECT list(app_settings) FROM app_settings), recursive := true) FROM {{booking_rows}})
), routed AS (
    SELECT application_id, src_partition, src_offset, status,
        CASE
            WHEN status <> 'dead' OR policy = 'rules' THEN out_topic
            WHEN policy IN ('fixed', 'publisher') THEN dlq_topic
        END AS to_topic,
        if(policy = 'publisher' OR policy = 'rules' AND out_partition = 0, 0, -1) AS to_partition
    FROM with_policy
), with_stop AS (
    SELECT *, bool_or(status = 'dead' AND to_topic IS NULL)
        OVER (PARTITION BY application_id, src_partition ORDER BY src_offset) AS stopped
    FROM routed
)
SELECT application_id, if(stopped, 'unprocessed', status) AS status, if(stopped, NULL, to_topic) AS out_topic,
    if(stopped OR to_topic IS NULL, NULL, to_partition) AS out_partition, count(*) AS row_count
FROM with_stop
GROUP BY ALL
