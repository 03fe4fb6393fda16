WITH producers AS (
    SELECT list_filter(headers, lambda h: h.key = 'producer')[-1].value AS producer,
        count(*) AS row_count, list_sort(list(octet_length(msg_value))) AS sizes
    FROM booking_records WHERE msg_value IS NOT NULL
    GROUP BY ALL
)
SELECT producer, permille, row_count, sizes[(row_count * permille + 999) // 1000]::INT AS size_bytes
FROM (SELECT *, unnest([500, 900, 990, 999]) AS permille FROM producers)
