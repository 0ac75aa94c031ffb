-- uses: session_lines log_span
WITH moments AS (
    SELECT unnest(generate_series(first_second // 900 * 900 + 900, last_second + 900, 900)) AS as_of FROM log_span
)
SELECT as_of, ip, make_timestamp(max(arrived)) AS last_ts, count(*) AS session_length,
       list(url ORDER BY place) FILTER (place <= 10) AS clickstream, count(*) FILTER (succeeded) AS success,
       count(*) FILTER (failed) AS error, count(*) FILTER (status_class = 'Other') AS other
FROM moments JOIN session_lines ON second < as_of
GROUP BY as_of, ip, session
HAVING max(arrived) >= (as_of - 1800) * 1000000
