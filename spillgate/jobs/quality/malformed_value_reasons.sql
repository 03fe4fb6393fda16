SELECT src_partition, src_offset, CASE
    WHEN regexp_full_match(value_text, '[ \t\n\r]*') THEN 'empty'
    WHEN value_text IS NULL THEN 'bad_encoding'
    WHEN json_text IS NULL THEN 'bad_syntax'
    WHEN json_type(json_text) <> 'OBJECT' THEN 'not_object'
    WHEN regexp_full_match(tires_json, '-?[0-9]+') THEN 'tires_out_of_range'
    ELSE 'tires_wrong_type'
END AS reason, octet_length(msg_value)::INT AS value_bytes
FROM {{distinct_bookings}}
WHERE state = 'malformed'
