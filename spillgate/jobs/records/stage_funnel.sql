WITH bookings AS {{distinct_bookings}}, visits AS (
    SELECT 1 AS step, 'source' AS visited, * FROM bookings
    UNION ALL SELECT 2, 'select-key-processor', * FROM bookings WHERE state <> 'malformed'
    UNION ALL SELECT 3, 'filter-tires-processor', * FROM bookings WHERE new_key IS NOT NULL
    UNION ALL SELECT 4, 'sink', * FROM bookings WHERE new_key IS NOT NULL AND number_of_tires >= 10
)
SELECT step, visited AS stage, count(src_offset) AS reached, count(*) FILTER (visits.stage = visited) AS failed,
    count(*) FILTER (step = 3 AND status = 'filtered') AS filtered, reached - failed - filtered AS passed
FROM (VALUES (1, 'source'), (2, 'select-key-processor'), (3, 'filter-tires-processor'), (4, 'sink')) steps(step, visited)
LEFT JOIN visits USING (step, visited)
GROUP BY step, visited
