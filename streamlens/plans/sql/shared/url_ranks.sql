-- uses: log_lines
WITH windows AS (
    SELECT CASE WHEN len(pieces) = 3 THEN pieces[2] ELSE '[error]' END AS url,
           unnest(generate_series(second + 1, second + 300)) AS tick
    FROM log_lines WHERE matched
)
SELECT tick, row_number() OVER (PARTITION BY tick ORDER BY count(*) DESC, url)::INT AS rank,
       url, count(*) AS n
FROM windows
GROUP BY tick, url
QUALIFY rank <= 10
