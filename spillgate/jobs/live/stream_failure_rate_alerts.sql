SELECT producer, time_bucket(INTERVAL 15 MINUTE, ts) - INTERVAL 15 MINUTE * back AS window_start,
    count(*) AS records, count(error_type) AS dead
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM {{distinct_bookings}})
GROUP BY ALL
HAVING dead >= 5 AND 3 * dead >= records
