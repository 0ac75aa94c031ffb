-- uses: log_lines log_span
-- Each site's five-minute totals at every second from its first tick to the log's last.
WITH panes AS (
    SELECT site, second + 1 AS tick, count(*) FILTER (succeeded) AS success, count(*) FILTER (failed) AS failure
    FROM log_lines GROUP BY ALL
), ticks AS (
    SELECT site, unnest(generate_series(min(tick), (SELECT last_second + 1 FROM log_span))) AS tick FROM panes GROUP BY site
)
SELECT site, tick, coalesce(sum(success) OVER recent, 0)::BIGINT AS success,
       coalesce(sum(failure) OVER recent, 0)::BIGINT AS failure
FROM ticks LEFT JOIN panes USING (site, tick)
WINDOW recent AS (PARTITION BY site ORDER BY tick ROWS 299 PRECEDING)
