WITH hours AS (
    SELECT producer, date_trunc('hour', ts) AS hour_start, count(*) AS records, count(error_type) AS dead
    FROM {{distinct_bookings}}
    GROUP BY ALL
), with_baseline AS (
    SELECT hours.*, (coalesce(sum(past.dead), 0) + 1) / (coalesce(sum(past.records), 0) + 2) AS baseline_share
    FROM hours LEFT JOIN hours AS past
        ON past.producer IS NOT DISTINCT FROM hours.producer
        AND date_diff('hour', past.hour_start, hours.hour_start) BETWEEN 1 AND 168
    GROUP BY ALL
)
SELECT *, (dead - records * baseline_share) / sqrt(records * baseline_share * (1 - baseline_share)) AS score
FROM with_baseline
WHERE dead >= 3 AND score > 4
