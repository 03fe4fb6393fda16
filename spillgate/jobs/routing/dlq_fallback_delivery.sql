WITH RECURSIVE offers AS (
    SELECT failure_id, coalesce(value_bytes, 0) AS size, dlq_topic AS topic, [dlq_topic] AS tried
    FROM {{route_reported_failures}} JOIN {{distinct_reports}} USING (failure_id)
    UNION ALL
    SELECT failure_id, size, fallback_topic, list_append(tried, fallback_topic)
    FROM offers JOIN topic_settings USING (topic)
    WHERE size > max_value_bytes AND NOT list_contains(tried, fallback_topic)
), last_offers AS (
    SELECT DISTINCT ON (failure_id) *, partition_count IS NOT NULL AND coalesce(size <= max_value_bytes, true) AS taken
    FROM offers LEFT JOIN topic_settings USING (topic)
    ORDER BY len(tried) DESC
)
SELECT failure_id, tried[1] AS first_topic, if(taken, topic, NULL) AS final_topic,
    (len(tried) - taken::INT)::INT AS refusals
FROM last_offers
