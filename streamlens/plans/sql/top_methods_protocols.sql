-- uses: log_lines
WITH windows AS (
    SELECT kind, CASE WHEN len(pieces) = 3 THEN pieces[place] ELSE '[error]' END AS name,
           unnest(generate_series(second + 1, second + 300)) AS tick
    FROM (SELECT *, unnest(['method', 'protocol']) AS kind, unnest([1, 3]) AS place FROM log_lines WHERE matched)
)
SELECT tick, kind, row_number() OVER (PARTITION BY tick, kind ORDER BY count(*) DESC, name)::INT AS rank,
       name, count(*) AS n
FROM windows
GROUP BY tick, kind, name
QUALIFY rank <= 10
