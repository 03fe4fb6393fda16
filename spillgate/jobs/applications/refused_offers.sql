SELECT application_id, src_partition, src_offset, arg_min(reason, restriction_id) AS reason
FROM (
    SELECT offer.application_id, src_partition, src_offset, restriction_id, reason, max_records,
        row_number() OVER (PARTITION BY offer.application_id, restriction_id, src_partition ORDER BY src_offset) AS place
    FROM $source offer
    JOIN write_restrictions rule ON rule.topic = offer.offered_to
        AND coalesce(rule.application_id, offer.application_id) = offer.application_id
        AND ts >= starts_at AND (ends_at IS NULL OR ts < ends_at)
)
WHERE place > coalesce(max_records, 0)
GROUP BY ALL
