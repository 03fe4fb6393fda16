WITH RECURSIVE peeled AS (
    SELECT dlq_topic, dlq_partition, dlq_offset, 0 AS layers, try(decode(msg_value)) AS inner_text
    FROM {{distinct_letters}}
    UNION ALL
    SELECT dlq_topic, dlq_partition, dlq_offset, layers + 1, inner_text ->> '$'
    FROM peeled WHERE try(json_type(inner_text)) = 'VARCHAR'
), cores AS (
    SELECT DISTINCT ON (dlq_topic, dlq_partition, dlq_offset) *, encode(inner_text) AS msg_value
    FROM peeled WHERE layers > 0
    ORDER BY layers DESC
)
SELECT dlq_topic, dlq_partition, dlq_offset, layers, inner_text,
    state, delivery_id, truck_id, number_of_tires, destination
FROM {{decoded_values of cores}}
