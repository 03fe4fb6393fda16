WITH with_stop AS (
    SELECT *, min(src_offset) FILTER (status = 'dead') OVER (PARTITION BY src_partition) AS stop
    FROM {{booking_rows}}
)
SELECT src_partition, src_offset, 'written' AS outcome, out_key, encoded AS out_value, error_type
FROM with_stop WHERE status = 'accepted' AND (stop IS NULL OR src_offset < stop)
UNION ALL
SELECT src_partition, src_offset, 'stopped', NULL, NULL, error_type
FROM with_stop WHERE src_offset = stop AND copy = 1
