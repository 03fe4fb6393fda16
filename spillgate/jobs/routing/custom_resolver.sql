SELECT failure_id, coalesce(application_id || '.' || phase || '.dlq', 'default-dlq-topic') AS dlq_topic,
    CASE WHEN phase IS NULL THEN 0 WHEN payload.number_of_tires >= 0 THEN payload.number_of_tires % 4 ELSE -1 END
        AS dlq_partition,
    phase IS NULL AS resolver_failed
FROM {{distinct_reports}}
