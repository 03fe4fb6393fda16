SELECT new_key, delivery_id, truck_id, count(*) AS records, min(ts) AS first_ts,
    count(*) OVER (PARTITION BY new_key) AS pair_count
FROM {{distinct_bookings}}
WHERE status = 'accepted'
GROUP BY new_key, delivery_id, truck_id
QUALIFY pair_count > 1
