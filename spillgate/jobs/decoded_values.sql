-- The rows of the source with the state and booking fields of their msg_value.
WITH as_text AS (
    SELECT *, try(decode(msg_value)) AS value_text FROM $source
), as_json AS (
    -- json_valid also lets trailing commas, NaN and Infinity pass.
    SELECT *, CASE WHEN json_valid(value_text) AND NOT regexp_matches(
        regexp_replace(value_text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[]}]|nan|inf'
    ) THEN value_text END AS json_text
    FROM as_text
), as_members AS (
    SELECT *, list_reverse(json_keys(json_text)) AS names, list_reverse(json_extract(json_text, '$.*')) AS parts
    FROM as_json
), with_tires AS (
    SELECT *, nullif(parts[list_position(names, 'numberOfTires')]::VARCHAR, 'null') AS tires_json FROM as_members
), with_state AS (
    SELECT *, CASE
        WHEN msg_value IS NULL OR json_type(json_text) = 'NULL' THEN 'tombstone'
        WHEN json_type(json_text) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN tires_json IS NULL THEN 'decoded'
        WHEN regexp_full_match(tires_json, '-?[0-9]+') AND try_cast(tires_json AS INT) IS NOT NULL THEN 'decoded'
        ELSE 'malformed'
    END AS state
    FROM with_tires
)
SELECT *,
    CASE WHEN state = 'decoded' THEN parts[list_position(names, 'deliveryId')] ->> '$' END AS delivery_id,
    CASE WHEN state = 'decoded' THEN parts[list_position(names, 'truckId')] ->> '$' END AS truck_id,
    CASE WHEN state = 'decoded' THEN try_cast(tires_json AS INT) END AS number_of_tires,
    CASE WHEN state = 'decoded' THEN parts[list_position(names, 'destination')] ->> '$' END AS destination
FROM with_state
