-- uses: log_span
WITH counts AS (
    SELECT site, epoch_us(arrival_ts) // 60000000 * 60 AS minute_start, count(*) AS n FROM access_log GROUP BY ALL
), minutes AS (
    SELECT site, unnest((SELECT generate_series(first_second // 60 * 60, last_second, 60) FROM log_span)) AS minute_start
    FROM (SELECT DISTINCT site FROM access_log)
), compared AS (
    SELECT *, count(*) OVER history AS known, sum(n) OVER history AS total, sum(n::HUGEINT * n) OVER history AS squares
    FROM (SELECT site, minute_start, coalesce(n, 0) AS n FROM minutes LEFT JOIN counts USING (site, minute_start))
    WINDOW history AS (PARTITION BY site ORDER BY minute_start ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT site, minute_start, n, total / 30 AS baseline, (30 * n - total) / sqrt(30 * squares - total * total) AS z
FROM compared
WHERE known = 30 AND 30 * squares > total * total AND (30 * n - total) * (30 * n - total) > 9 * (30 * squares - total * total)
