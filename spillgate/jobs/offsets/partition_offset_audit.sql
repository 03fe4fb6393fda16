WITH offsets AS (
    SELECT src_partition, src_offset, count(*) AS copies,
        coalesce(src_offset - lag(src_offset) OVER (PARTITION BY src_partition ORDER BY src_offset) - 1, 0) AS gap
    FROM booking_records
    GROUP BY src_partition, src_offset
)
SELECT src_partition, min(src_offset) AS first_offset, max(src_offset) AS last_offset, count(*) AS records,
    sum(copies - 1)::BIGINT AS repeated_rows, count(*) FILTER (gap > 0) AS gaps,
    sum(gap)::BIGINT AS missing_offsets, max(gap) AS longest_gap
FROM offsets
GROUP BY ALL
