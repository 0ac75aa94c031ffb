WITH timed AS (
    SELECT event_type, epoch_us(ts) // 1000000 AS second FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL
)
SELECT tick, event_type, count(*) AS n
FROM (SELECT event_type, unnest(generate_series(second // 10 * 10 + 10, second + 300, 10)) AS tick FROM timed)
GROUP BY tick, event_type
