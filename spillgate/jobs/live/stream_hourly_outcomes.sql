SELECT date_trunc('hour', ts) AS hour_start, status, out_topic, count(*) AS records
FROM {{distinct_bookings}}
GROUP BY ALL
