-- uses: log_lines
WITH windows AS (
    SELECT site, host,
           unnest(generate_series(second // 60 * 60 + 60, second + 300, 60)) AS tick
    FROM log_lines
    WHERE host NOT IN ('', translate(site, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
)
SELECT site, tick, row_number() OVER (PARTITION BY site, tick ORDER BY count(*) DESC, host)::INT AS rank,
       host, count(*) AS n
FROM windows
GROUP BY site, tick, host
QUALIFY rank <= 10
