-- uses: whole_sessions
SELECT coalesce(nullif(first_host, ''), '(none)') AS host, count(*) AS sessions, count(*) FILTER (lines = 1) AS bounces,
       count(*) FILTER (errors > 0) AS with_errors, avg(lines) AS mean_length
FROM whole_sessions
GROUP BY host
