SELECT src_partition, src_offset, status, new_key, phase, stage, error_type, CASE error_type
    WHEN 'malformed_payload' THEN 'The value is not one JSON object of the expected shape'
    WHEN 'invalid_delivery' THEN 'Number of tires cannot be negative'
    WHEN 'record_too_large' THEN 'The encoded value is longer than 512 bytes'
    WHEN 'null_field'
        THEN if(delivery_id IS NULL, 'deliveryId', if(truck_id IS NULL, 'truckId', 'numberOfTires')) || ' is null'
END AS error_message
FROM {{booking_rows}}
