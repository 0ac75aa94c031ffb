-- uses: log_lines
WITH windows AS (
    SELECT ip, tick, count(*) AS n
    FROM (SELECT ip, unnest(generate_series(second + 1, second + 300)) AS tick FROM log_lines WHERE matched)
    GROUP BY ip, tick
)
SELECT ip, (sum(n) // 300)::BIGINT AS requests, max(n) AS peak, first(tick ORDER BY n DESC, tick) AS peak_tick
FROM windows
GROUP BY ip
