-- Every pair of a report and a rule that it matches, and whether the rule wins in its set.
SELECT failure_id, rules.*,
    row_number() OVER (PARTITION BY failure_id, rule_set ORDER BY rule_rank, rule_id) = 1 AS wins
FROM {{distinct_reports}} JOIN routing_rules AS rules
    ON (on_phase IS NULL OR on_phase = phase)
    AND (on_stage IS NULL OR on_stage = stage)
    AND (on_error_type IS NULL OR on_error_type = error_type)
    AND (on_null_field IS NULL OR payload IS NOT NULL AND CASE on_null_field
        WHEN 'delivery_id' THEN payload.delivery_id IS NULL
        WHEN 'truck_id' THEN payload.truck_id IS NULL
        WHEN 'number_of_tires' THEN payload.number_of_tires IS NULL
        WHEN 'destination' THEN payload.destination IS NULL
    END)
