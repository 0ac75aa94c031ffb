-- uses: whole_sessions log_span
WITH ticks AS (
    SELECT unnest(generate_series(first_second // 10 * 10 + 10, last_second + 10, 10)) AS tick FROM log_span
), lifetimes AS (
    SELECT began // 1000000 AS began, ended // 1000000 AS ended FROM whole_sessions
)
SELECT tick, count(*) FILTER (ended >= tick - 1800) AS live, count(*) FILTER (began >= tick - 10) AS started,
       count(*) FILTER (ended < tick - 1800) AS expired
FROM ticks LEFT JOIN lifetimes ON began < tick AND ended >= tick - 1810
GROUP BY tick
