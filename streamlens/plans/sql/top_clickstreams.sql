-- uses: whole_sessions
WITH openings AS (
    SELECT depth::INT AS depth, array_to_string(urls[:depth], ' ') AS path
    FROM (SELECT urls[:10] AS urls, unnest(generate_series(1, least(lines, 10))) AS depth FROM whole_sessions)
)
SELECT depth, row_number() OVER (PARTITION BY depth ORDER BY count(*) DESC, path)::INT AS rank, path, count(*) AS sessions
FROM openings
GROUP BY depth, path
QUALIFY rank <= 10
