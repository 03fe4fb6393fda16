WITH with_run AS (
    SELECT *, count(error_type) OVER (PARTITION BY src_partition ORDER BY src_offset ROWS 4 PRECEDING) AS recent_dead
    FROM {{distinct_bookings}}
), with_halt AS (
    SELECT *, min(src_offset) FILTER (recent_dead = 5) OVER (PARTITION BY src_partition) AS halt_offset,
        if(src_offset > halt_offset, 'unprocessed', status) AS ending
    FROM with_run
)
SELECT src_partition, halt_offset,
    count(*) FILTER (ending = 'accepted') AS accepted, count(*) FILTER (ending = 'filtered') AS filtered,
    count(*) FILTER (ending = 'dead') AS dead, count(*) FILTER (ending = 'unprocessed') AS unprocessed
FROM with_halt
GROUP BY ALL
