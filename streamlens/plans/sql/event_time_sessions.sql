-- uses: log_lines
WITH paused AS (
    SELECT *, logged - lag(logged) OVER (PARTITION BY site, ip ORDER BY logged, seq) AS pause
    FROM (SELECT DISTINCT seq, site, ip, logged, url, failed FROM log_lines WHERE arrived - logged <= 60000000)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY site, ip ORDER BY logged) AS session FROM paused
)
SELECT site, ip, make_timestamp(min(logged)) AS first_ts, make_timestamp(max(logged)) AS last_ts, count(*) AS session_length,
       list(url ORDER BY logged, seq)[:10] AS clickstream, count(*) FILTER (failed) AS error
FROM numbered
GROUP BY site, ip, session
