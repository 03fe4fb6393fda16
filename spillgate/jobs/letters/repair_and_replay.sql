WITH letters AS {{distinct_letters}}, decisions AS (
    SELECT DISTINCT ON (dlq_topic, dlq_partition, dlq_offset) *
    FROM triage_decisions WHERE verdict IS NOT NULL
    ORDER BY decided_at DESC, decision_id DESC
), repaired AS (
    SELECT * REPLACE (
        'decoded' AS state,
        coalesce(fix_delivery_id, delivery_id) AS delivery_id,
        coalesce(fix_truck_id, truck_id) AS truck_id,
        coalesce(fix_number_of_tires, number_of_tires) AS number_of_tires,
        coalesce(fix_destination, destination) AS destination
    )
    FROM {{decoded_values of letters}} JOIN decisions USING (dlq_topic, dlq_partition, dlq_offset)
    WHERE verdict = 'repair'
)
SELECT dlq_topic, dlq_partition, dlq_offset, decision_id,
    delivery_id, truck_id, number_of_tires, destination, status, error_type
FROM {{judged_bookings of repaired}}
