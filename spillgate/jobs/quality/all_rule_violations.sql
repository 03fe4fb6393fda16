WITH broken AS (
    SELECT src_partition, src_offset, if(state <> 'decoded', [state], list_filter([
        if(delivery_id IS NULL, 'null_delivery_id', NULL),
        if(truck_id IS NULL, 'null_truck_id', NULL),
        if(number_of_tires IS NULL, 'null_tires', NULL),
        if(number_of_tires < 0, 'negative_tires', NULL),
        if(strlen(encoded) > 512, 'too_large', NULL)
    ], lambda name: name IS NOT NULL)) AS checks
    FROM {{distinct_bookings}}
)
SELECT src_partition, src_offset, unnest(checks) AS check_name,
    generate_subscripts(checks, 1)::INT AS violation_rank, len(checks)::INT AS violation_count
FROM broken
