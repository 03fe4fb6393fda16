WITH judged AS (
    SELECT booking_id, delivery_id || truck_id AS new_key, CASE
        WHEN new_key IS NULL THEN ['dead', 'select-key-processor', 'null_field']
        WHEN number_of_tires IS NULL THEN ['dead', 'filter-tires-processor', 'null_field']
        WHEN number_of_tires < 0 THEN ['dead', 'filter-tires-processor', 'invalid_delivery']
        WHEN number_of_tires < 10 THEN ['filtered']
        ELSE ['accepted']
    END AS outcome
    FROM booking_outbox
)
SELECT booking_id, outcome[1] AS status, new_key, outcome[2] AS stage, outcome[3] AS error_type FROM judged
