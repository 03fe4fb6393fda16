WITH to_read AS (
    SELECT DISTINCT src_partition, src_offset, ts,
        unnest((SELECT list(DISTINCT application_id) FROM offset_commits)) AS application_id
    FROM booking_records
), waits AS (
    SELECT to_read.*, (epoch_us(min(committed_at)) - epoch_us(ts)) / 1e6 AS wait
    FROM to_read LEFT JOIN offset_commits AS commits
        ON commits.application_id = to_read.application_id
        AND commits.src_partition = to_read.src_partition
        AND next_offset > src_offset
    GROUP BY to_read.src_partition, src_offset, ts, to_read.application_id
)
SELECT application_id, (ts AT TIME ZONE 'UTC')::DATE AS event_date,
    count(wait) AS done_records, count(*) - count(wait) AS pending_records,
    avg(if(wait < 0, 0, wait)) AS mean_delay_seconds, max(if(wait < 0, 0, wait)) AS max_delay_seconds
FROM waits
GROUP BY ALL
