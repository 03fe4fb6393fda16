-- Decoded rows with their outcome in the delivery flow and their route under the delivery rules.
WITH with_encoding AS (
    SELECT *, delivery_id || truck_id AS new_key, json_object(
        'deliveryId', delivery_id, 'truckId', truck_id, 'numberOfTires', number_of_tires, 'destination', destination
    )::VARCHAR AS encoded
    FROM $source
), with_verdict AS (
    SELECT *, CASE
        WHEN state = 'malformed' THEN ['dead', 'deserialization', 'source', 'malformed_payload']
        WHEN new_key IS NULL THEN ['dead', 'processing', 'select-key-processor', 'null_field']
        WHEN number_of_tires IS NULL THEN ['dead', 'processing', 'filter-tires-processor', 'null_field']
        WHEN number_of_tires < 0 THEN ['dead', 'processing', 'filter-tires-processor', 'invalid_delivery']
        WHEN number_of_tires < 10 THEN ['filtered']
        WHEN strlen(encoded) > 512 THEN ['dead', 'production', 'sink', 'record_too_large']
        ELSE ['accepted']
    END AS outcome
    FROM with_encoding
)
SELECT * EXCLUDE (outcome), outcome[1] AS status, outcome[2] AS phase, outcome[3] AS stage, outcome[4] AS error_type,
    CASE
        WHEN status = 'accepted' THEN 'filtered-delivery-booked-topic'
        WHEN status = 'filtered' THEN NULL
        WHEN state = 'decoded' AND number_of_tires IS NULL THEN 'null-number-of-tires-dlq-topic'
        WHEN error_type = 'invalid_delivery' THEN 'invalid-delivery-dlq-topic'
        WHEN stage = 'select-key-processor' THEN 'select-key-processor-dlq-topic'
        ELSE 'default-dlq-topic'
    END AS out_topic,
    CASE WHEN out_topic = 'default-dlq-topic' THEN 0 END AS out_partition,
    CASE status WHEN 'accepted' THEN new_key WHEN 'dead' THEN msg_key END AS out_key,
    CASE status WHEN 'accepted' THEN hex(encode(encoded)) WHEN 'dead' THEN hex(msg_value) END AS value_hex
FROM with_verdict
