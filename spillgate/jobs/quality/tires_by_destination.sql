SELECT destination,
    sum(if(status = 'accepted', number_of_tires, 0))::BIGINT AS accepted_tires,
    sum(if(status = 'filtered', number_of_tires, 0))::BIGINT AS filtered_tires,
    sum(if(status = 'dead' AND number_of_tires > 0, number_of_tires, 0))::BIGINT AS dead_tires,
    count(*) FILTER (status = 'dead') AS dead_records
FROM {{distinct_bookings}}
WHERE state = 'decoded'
GROUP BY ALL
