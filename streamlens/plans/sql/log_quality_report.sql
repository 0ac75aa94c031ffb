-- uses: log_lines
SELECT site, second // 3600 * 3600 AS hour_start, count(*) AS received, count(*) - count(DISTINCT seq) AS copies,
       count(DISTINCT seq) FILTER (NOT matched) AS malformed,
       count(DISTINCT seq) FILTER (len(pieces) <> 3) AS odd_request,
       count(DISTINCT seq) FILTER (matched AND logged IS NULL) AS bad_time,
       count(DISTINCT seq) FILTER (arrived - logged > 60000000) AS late,
       count(DISTINCT seq) FILTER (arrived < logged) AS ahead
FROM log_lines
GROUP BY site, hour_start
