WITH marks AS (
    SELECT site, epoch_us(arrival_ts) AS mark FROM access_log
    UNION
    SELECT site, unnest((SELECT [epoch_us(min(arrival_ts)), epoch_us(max(arrival_ts))] FROM access_log))
    FROM (SELECT site FROM access_log UNION SELECT site FROM sites)
)
SELECT site, make_timestamp(previous) AS silent_from, make_timestamp(mark) AS silent_to, (mark - previous) / 1e6 AS seconds
FROM (SELECT *, lag(mark) OVER (PARTITION BY site ORDER BY mark) AS previous FROM marks)
WHERE mark - previous > 30000000
