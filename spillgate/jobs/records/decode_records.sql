SELECT src_partition, src_offset, msg_key, state, delivery_id, truck_id, number_of_tires, destination
FROM {{decoded_values of booking_records}}
