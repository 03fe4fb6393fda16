WITH letters AS (
    SELECT src_partition, src_offset, coalesce(headers, []) || [
        {key: 'dlt-original-topic', value: topic},
        {key: 'dlt-original-partition', value: src_partition::VARCHAR},
        {key: 'dlt-original-offset', value: src_offset::VARCHAR},
        {key: 'dlt-original-timestamp', value: floor(epoch_us(ts) / 1000)::BIGINT::VARCHAR},
        {key: 'dlt-exception-type', value: error_type},
        {key: 'dlt-exception-stage', value: stage}
    ] AS entries
    FROM {{distinct_bookings}} WHERE status = 'dead'
)
SELECT src_partition, src_offset, (generate_subscripts(entries, 1) - 1)::INT AS header_index,
    unnest(entries).key AS header_key, unnest(entries).value AS header_value
FROM letters
