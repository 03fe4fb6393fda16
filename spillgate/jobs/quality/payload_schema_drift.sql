WITH fields AS (
    SELECT producer, ts, names, parts, unnest(list_distinct(names)) AS field_name FROM {{distinct_bookings}}
), typed AS (
    SELECT *, parts[list_position(names, field_name)]::VARCHAR AS part, CASE
        WHEN part = 'null' THEN 'null'
        WHEN part IN ('true', 'false') THEN 'boolean'
        WHEN part[1] = '"' THEN 'string'
        WHEN part[1] = '[' THEN 'array'
        WHEN part[1] = '{' THEN 'object'
        WHEN regexp_full_match(part, '-?[0-9]+') THEN 'integer'
        ELSE 'number'
    END AS json_type
    FROM fields
)
SELECT producer, field_name, json_type, count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts,
    field_name IN ('deliveryId', 'truckId', 'destination') AND json_type IN ('string', 'null')
        OR field_name = 'numberOfTires' AND json_type IN ('integer', 'null') AS in_schema
FROM typed
GROUP BY producer, field_name, json_type
