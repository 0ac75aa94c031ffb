-- uses: log_lines log_span
WITH windows AS (
    SELECT site, second, failed, unnest(generate_series(second // 60 * 60 + 60, second + 3600, 60)) AS tick
    FROM log_lines WHERE succeeded OR failed
), rates AS (
    SELECT site, tick, count(*) FILTER (failed) / count(*) / 0.001::DOUBLE AS long_burn,
           avg(failed::INT) FILTER (second >= tick - 300) / 0.001::DOUBLE AS short_burn
    FROM windows WHERE tick <= (SELECT last_second + 60 FROM log_span)
    GROUP BY site, tick
), burning AS (
    SELECT *, tick - 60 * row_number() OVER (PARTITION BY site ORDER BY tick) AS period
    FROM rates WHERE long_burn > 14.4 AND short_burn > 14.4
)
SELECT site, min(tick) AS first_tick, max(tick) AS last_tick, max(long_burn) AS peak_burn
FROM burning
GROUP BY site, period
