WITH with_stop AS (
    SELECT *, min(src_offset) FILTER (phase <> 'processing') OVER (PARTITION BY src_partition) AS stop
    FROM {{booking_rows}}
)
SELECT src_partition, src_offset, if(status = 'dead', 'dead_letter', 'written') AS outcome, out_topic, out_key, phase
FROM with_stop WHERE status <> 'filtered' AND (stop IS NULL OR src_offset < stop)
UNION ALL
SELECT src_partition, src_offset, 'stopped', NULL, NULL, phase
FROM with_stop WHERE src_offset = stop AND copy = 1
