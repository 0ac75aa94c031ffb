-- uses: log_lines
WITH counted AS (
    SELECT status_class, coalesce(logged, arrived) // 1000000 AS second
    FROM log_lines WHERE logged IS NULL OR arrived - logged <= 60000000
)
SELECT tick, status_class, count(*) AS n
FROM (SELECT status_class, unnest(generate_series(second + 1, second + 300)) AS tick FROM counted)
GROUP BY tick, status_class
