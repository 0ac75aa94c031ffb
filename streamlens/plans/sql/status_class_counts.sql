-- uses: log_lines
SELECT tick, status_class, count(*) AS n
FROM (SELECT status_class, unnest(generate_series(second + 1, second + 300)) AS tick FROM log_lines)
GROUP BY tick, status_class
