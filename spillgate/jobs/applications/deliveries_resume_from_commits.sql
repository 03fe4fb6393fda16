WITH positions AS (
    SELECT DISTINCT ON (src_partition) src_partition, next_offset
    FROM offset_commits WHERE application_id = 'dispatch-routed'
    ORDER BY committed_at DESC, commit_id DESC
)
SELECT written.*
FROM {{deliveries_routed_stream}} AS written LEFT JOIN positions USING (src_partition)
WHERE next_offset IS NULL OR src_offset >= next_offset
