WITH positions AS (
    SELECT DISTINCT ON (application_id, src_partition) * FROM offset_commits ORDER BY committed_at DESC, commit_id DESC
), to_read AS (
    SELECT *, unnest((SELECT list(DISTINCT application_id) FROM offset_commits)) AS application_id
    FROM {{distinct_bookings}}
), judged AS (
    SELECT *, next_offset IS NULL OR src_offset >= next_offset AS pending
    FROM to_read LEFT JOIN positions USING (application_id, src_partition)
)
SELECT application_id, src_partition, next_offset, count(*) FILTER (pending) AS pending_records,
    count(*) FILTER (pending AND status = 'dead') AS pending_dead, min(ts) FILTER (pending) AS oldest_pending_ts,
    min(src_offset) FILTER (pending AND status = 'dead') AS next_dead_offset
FROM judged
GROUP BY ALL
