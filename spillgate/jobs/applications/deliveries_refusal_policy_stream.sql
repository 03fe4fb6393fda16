WITH bookings AS (
    SELECT *, CASE WHEN status = 'accepted' THEN out_topic END AS offered_to,
        unnest(['dispatch-routed', 'dispatch-fixed', 'dispatch-publisher', 'dispatch-strict']) AS application_id
    FROM {{distinct_bookings}}
    WHERE status <> 'filtered'
), letters AS (
    SELECT * EXCLUDE (offered_to, reason), coalesce(error_type, reason) AS failure,
        CASE WHEN failure IS NULL OR application_id = 'dispatch-strict' THEN NULL
            WHEN application_id = 'dispatch-routed' AND reason IS NULL THEN out_topic
            ELSE 'default-dlq-topic' END AS offered_to
    FROM bookings LEFT JOIN {{refused_offers of bookings}} USING (application_id, src_partition, src_offset)
), answered AS (
    SELECT *, min(src_offset) FILTER (reason IS NOT NULL OR failure IS NOT NULL AND offered_to IS NULL)
        OVER (PARTITION BY application_id, src_partition) AS stop
    FROM letters LEFT JOIN {{refused_offers of letters}} USING (application_id, src_partition, src_offset)
), handled AS (
    FROM answered WHERE stop IS NULL OR src_offset < stop
)
SELECT application_id, src_partition, src_offset, 'written' AS outcome, out_topic, NULL::int AS out_partition,
    out_key, value_hex, failure AS error_type
FROM handled WHERE failure IS NULL
UNION ALL
SELECT application_id, src_partition, src_offset, 'dead_letter', offered_to,
    CASE WHEN application_id <> 'dispatch-fixed' AND offered_to = 'default-dlq-topic' THEN 0 END,
    msg_key, hex(msg_value), failure
FROM handled WHERE failure IS NOT NULL
UNION ALL
SELECT application_id, src_partition, src_offset, 'stopped', NULL, NULL, NULL, NULL, coalesce(reason, failure)
FROM answered WHERE src_offset = stop
