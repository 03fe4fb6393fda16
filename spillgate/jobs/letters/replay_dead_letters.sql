WITH letters AS {{distinct_letters}}, decoded AS {{decoded_values of letters}}
SELECT dlq_topic, dlq_partition, dlq_offset, attempts, status, out_topic, out_key, value_hex
FROM {{judged_bookings of decoded}} WHERE attempts < 3
UNION ALL
SELECT dlq_topic, dlq_partition, dlq_offset, attempts, 'parked', 'parking-lot-topic', msg_key, hex(msg_value)
FROM letters WHERE attempts >= 3
