WITH with_start AS (
    SELECT *, ts < TIMESTAMP '2025-03-10 09:00:00' AS earlier,
        min(src_offset) FILTER (NOT earlier) OVER (PARTITION BY src_partition) AS start_offset
    FROM {{distinct_bookings}}
)
SELECT src_partition, start_offset,
    count(*) FILTER (src_offset >= start_offset AND status = 'accepted') AS accepted,
    count(*) FILTER (src_offset >= start_offset AND status = 'filtered') AS filtered,
    count(*) FILTER (src_offset >= start_offset AND status = 'dead') AS dead,
    count(*) FILTER (src_offset >= start_offset AND earlier) AS earlier_records
FROM with_start
GROUP BY ALL
