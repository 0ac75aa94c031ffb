-- uses: log_lines
WITH windows AS (
    SELECT referrer,
           unnest(generate_series(second + 1, second + 300)) AS tick
    FROM log_lines WHERE referrer NOT IN ('', '-')
)
SELECT tick, row_number() OVER (PARTITION BY tick ORDER BY count(*) DESC, referrer)::INT AS rank,
       referrer, count(*) AS n
FROM windows
GROUP BY tick, referrer
QUALIFY rank <= 10
