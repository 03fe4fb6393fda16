WITH judged AS (
    SELECT min_tires, number_of_tires, CASE
        WHEN phase IN ('deserialization', 'processing') THEN 'dead'
        WHEN number_of_tires < min_tires THEN 'filtered'
        WHEN strlen(encoded) > 512 THEN 'dead'
        ELSE 'accepted'
    END AS ending
    FROM (SELECT *, unnest(range(41)) AS min_tires FROM {{distinct_bookings}})
)
SELECT min_tires::INT AS min_tires, count(*) FILTER (ending = 'accepted') AS accepted,
    count(*) FILTER (ending = 'filtered') AS filtered, count(*) FILTER (ending = 'dead') AS dead,
    coalesce(sum(number_of_tires) FILTER (ending = 'accepted'), 0)::BIGINT AS accepted_tires
FROM range(41) AS thresholds (min_tires) LEFT JOIN judged USING (min_tires)
GROUP BY ALL
