-- uses: log_lines log_span
WITH ticks AS (
    SELECT site, tenant,
           unnest((SELECT generate_series(first_second // 60 * 60 + 60, last_second + 60, 60) FROM log_span)) AS tick
    FROM sites WHERE tenant IS NOT NULL
), windows AS (
    SELECT site, succeeded, failed, unnest(generate_series(second // 60 * 60 + 60, second + 300, 60)) AS tick FROM log_lines
), totals AS (
    SELECT tenant, tick, count(*) FILTER (succeeded) AS success, count(*) FILTER (failed) AS failure
    FROM ticks LEFT JOIN windows USING (site, tick)
    GROUP BY tenant, tick
)
SELECT *, failure / nullif(success, 0) AS ratio,
       CASE WHEN success + failure <= 100 THEN 'insufficient' WHEN 2 * failure > success THEN 'breach' ELSE 'ok' END
           AS verdict
FROM totals
