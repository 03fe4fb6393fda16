WITH with_version AS (
    SELECT *, list_filter(headers, lambda h: h.key = 'app-version')[-1].value AS app_version
    FROM {{distinct_bookings}}
), with_frequency AS (
    SELECT *, count(error_type) OVER (PARTITION BY producer, app_version, error_type) AS frequency FROM with_version
)
SELECT producer, app_version, count(*) AS records, count(error_type) AS dead, dead / records AS dead_share,
    first(error_type ORDER BY frequency DESC, error_type) AS top_error_type
FROM with_frequency
GROUP BY producer, app_version
