WITH with_gap AS (
    SELECT *, failed_at - lag(failed_at) OVER (
        PARTITION BY application_id, src_partition, error_type ORDER BY failed_at
    ) AS gap
    FROM {{distinct_reports}}
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTE) OVER (
        PARTITION BY application_id, src_partition, error_type ORDER BY failed_at
    ) AS incident
    FROM with_gap
)
SELECT application_id, src_partition, error_type,
    min(failed_at) AS started_at, max(failed_at) AS ended_at, count(*) AS failures
FROM numbered
GROUP BY application_id, src_partition, error_type, incident
