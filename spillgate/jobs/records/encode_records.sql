SELECT booking_id, delivery_id AS msg_key, json_object(
    'deliveryId', delivery_id, 'truckId', truck_id, 'numberOfTires', number_of_tires, 'destination', destination
)::VARCHAR AS json_value, strlen(json_value)::INT AS value_bytes
FROM booking_outbox
