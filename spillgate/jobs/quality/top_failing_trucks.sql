WITH trucks AS (
    SELECT ts::DATE AS event_date, truck_id, count(error_type) AS dead, count(*) AS records
    FROM {{distinct_bookings}} WHERE truck_id IS NOT NULL
    GROUP BY ALL
)
SELECT event_date, (row_number() OVER (PARTITION BY event_date ORDER BY dead DESC, truck_id))::INT AS truck_rank,
    truck_id, dead, records
FROM trucks
WHERE dead > 0
QUALIFY truck_rank <= 10
