WITH with_origin AS (
    SELECT *,
        list_filter(headers, lambda h: h.key = 'dlt-original-topic')[1].value AS origin_topic,
        list_filter(headers, lambda h: h.key = 'dlt-original-partition')[1].value AS origin_partition,
        list_filter(headers, lambda h: h.key = 'dlt-original-offset')[1].value AS origin_offset
    FROM {{distinct_letters}}
)
SELECT DISTINCT ON (origin_topic, origin_partition, origin_offset) origin_topic, origin_partition, origin_offset,
    count(*) OVER origin AS letters, min(ts) OVER origin AS first_ts, ts AS last_ts,
    dlq_topic AS last_dlq_topic, recorded_type AS last_error_type, attempts
FROM with_origin
WHERE origin_topic || origin_partition || origin_offset IS NOT NULL
WINDOW origin AS (PARTITION BY origin_topic, origin_partition, origin_offset)
ORDER BY ts DESC, dlq_topic DESC, dlq_partition DESC, dlq_offset DESC
