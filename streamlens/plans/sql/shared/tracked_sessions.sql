-- uses: log_lines
-- All sessions, with malformed lines under a placeholder address.
WITH paused AS (
    SELECT * REPLACE (coalesce(ip, 'error') AS ip, coalesce(url, 'error') AS url),
           arrived - lag(arrived) OVER (PARTITION BY coalesce(ip, 'error') ORDER BY arrived, seq) AS pause
    FROM log_lines
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY ip ORDER BY arrived) AS session FROM paused
)
SELECT ip, make_timestamp(min(arrived)) AS first_ts, make_timestamp(max(arrived)) AS last_ts, count(*) AS session_length,
       list(url ORDER BY arrived, seq)[:10] AS clickstream, count(*) FILTER (succeeded) AS success,
       count(*) FILTER (failed) AS error, count(*) FILTER (matched AND status_class = 'Other') AS other
FROM numbered
GROUP BY ip, session
