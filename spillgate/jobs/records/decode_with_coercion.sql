WITH coercions AS (
    SELECT *, CASE
        WHEN regexp_full_match(tires_json, '"-?[0-9]+"') THEN try_cast(trim(tires_json, '"') AS INT)
        WHEN regexp_matches(tires_json, '^-?[0-9]') THEN try_cast(trunc(try_cast(tires_json AS DOUBLE)) AS INT)
    END AS tires,
    state = 'malformed' AND (tires IS NOT NULL OR tires_json IS NOT DISTINCT FROM '""') AS coerced
    FROM {{decoded_values of booking_records}}
)
SELECT src_partition, src_offset, if(coerced, 'decoded', state) AS state, tires AS number_of_tires, coerced
FROM coercions
