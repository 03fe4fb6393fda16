WITH timed AS (
    SELECT src_partition, src_offset, msg_key, ts, max(ts) OVER (
        PARTITION BY src_partition ORDER BY src_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS partition_time
    FROM {{distinct_bookings}}
)
SELECT *, (epoch_us(partition_time) - epoch_us(ts)) // 1000 AS late_ms
FROM timed
WHERE ts < partition_time - INTERVAL 1 HOUR
