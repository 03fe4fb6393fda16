WITH rewinds AS (
    SELECT commit_id, application_id, src_partition,
        lag(next_offset) OVER (PARTITION BY application_id, src_partition ORDER BY committed_at, commit_id)
            AS from_offset,
        next_offset AS to_offset
    FROM offset_commits
    QUALIFY to_offset < from_offset
)
SELECT rewinds.*, count(status) AS records,
    count(*) FILTER (status = 'accepted') AS accepted, count(*) FILTER (status = 'dead') AS dead
FROM rewinds LEFT JOIN {{distinct_bookings}} AS bookings
    ON bookings.src_partition = rewinds.src_partition AND src_offset >= to_offset AND src_offset < from_offset
GROUP BY ALL
