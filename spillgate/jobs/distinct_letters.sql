SELECT DISTINCT * REPLACE (ts AT TIME ZONE 'UTC' AS ts),
    list_filter(headers, lambda h: h.key = 'dlt-exception-type')[-1].value AS recorded_type,
    list_filter(headers, lambda h: h.key = 'dlt-exception-stage')[-1].value AS recorded_stage,
    try_cast(regexp_extract(
        list_filter(headers, lambda h: h.key = 'dlt-original-partition')[-1].value, '^[0-9]+$'
    ) AS INT) AS src_partition,
    try_cast(regexp_extract(
        list_filter(headers, lambda h: h.key = 'dlt-original-offset')[-1].value, '^[0-9]+$'
    ) AS BIGINT) AS src_offset,
    coalesce(len(list_filter(headers, lambda h: h.key = 'dlt-original-topic')), 0)::INT AS attempts
FROM dead_letters
