WITH days AS (
    SELECT ts::DATE AS event_date, count(*) AS records,
        count(*) FILTER (status = 'accepted') AS accepted, count(*) FILTER (status = 'dead') AS dead
    FROM {{distinct_bookings}}
    GROUP BY ALL
)
SELECT *, 10 * dead <= records AS passed, if(passed, accepted, 0) AS published, accepted - published AS held
FROM days
