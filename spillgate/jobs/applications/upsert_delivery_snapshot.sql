WITH candidates AS (
    SELECT DISTINCT ON (new_key)
        new_key AS delivery_key, delivery_id, truck_id, number_of_tires, destination, ts AS updated_at
    FROM {{distinct_bookings}} WHERE status = 'accepted'
    ORDER BY ts DESC, src_partition DESC, src_offset DESC
), held AS (
    SELECT * REPLACE (updated_at AT TIME ZONE 'UTC' AS updated_at) FROM delivery_snapshot
), changed AS (
    SELECT candidates.*, if(held.delivery_key IS NULL, 'inserted', 'updated') AS change
    FROM candidates LEFT JOIN held ON candidates.delivery_key = held.delivery_key
    WHERE held.delivery_key IS NULL OR candidates.updated_at > held.updated_at
)
SELECT * FROM changed
UNION ALL
SELECT *, 'unchanged' FROM held ANTI JOIN changed USING (delivery_key)
