WITH bookings AS {{distinct_bookings}}
SELECT DISTINCT ON (failed.src_partition, failed.src_offset) failed.src_partition, failed.src_offset, failed.msg_key,
    sound.ts AS recovered_ts, sound.status AS recovered_status,
    (epoch_us(sound.ts) - epoch_us(failed.ts)) // 1000 AS wait_ms
FROM (SELECT * FROM bookings WHERE status = 'dead') AS failed
LEFT JOIN (SELECT * FROM bookings WHERE status <> 'dead' AND msg_key <> '') AS sound
    ON sound.msg_key = failed.msg_key
    AND (sound.ts, sound.src_partition, sound.src_offset) > (failed.ts, failed.src_partition, failed.src_offset)
ORDER BY sound.ts, sound.src_partition, sound.src_offset
