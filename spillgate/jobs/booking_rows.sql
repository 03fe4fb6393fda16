-- Every row of the booking log with its outcome. The rows with copy = 1 are the distinct records.
WITH decoded_log AS {{decoded_values of booking_records}}
SELECT * REPLACE (ts AT TIME ZONE 'UTC' AS ts),
    list_filter(headers, lambda h: h.key = 'producer')[-1].value AS producer,
    row_number() OVER (PARTITION BY src_partition, src_offset) AS copy
FROM {{judged_bookings of decoded_log}}
