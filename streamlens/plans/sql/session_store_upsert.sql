-- uses: session_lines
WITH saved AS (
    SELECT ip, epoch_us(last_seen) AS ended, session_length AS lines, clickstream AS urls,
           coalesce(statuses.success, 0) AS success, coalesce(statuses.error, 0) AS error, coalesce(statuses.other, 0) AS other
    FROM saved_sessions
), latest AS (
    SELECT ip, session, min(arrived) AS began, max(arrived) AS ended, count(*) AS lines, list(url ORDER BY place) AS urls,
           count(*) FILTER (succeeded) AS success, count(*) FILTER (failed) AS error,
           count(*) FILTER (status_class = 'Other') AS other
    FROM session_lines
    GROUP BY ip, session
    QUALIFY session = max(session) OVER (PARTITION BY ip)
), changes AS (
    SELECT ip, CASE WHEN saved.ended IS NULL THEN 'inserted' WHEN latest.ended IS NULL THEN 'kept'
                    WHEN session = 0 AND began - saved.ended <= 1800000000 THEN 'continued' ELSE 'replaced' END AS change
    FROM saved FULL JOIN latest USING (ip)
), parts AS (
    SELECT *, 1 AS part FROM changes JOIN saved USING (ip) WHERE change IN ('kept', 'continued')
    UNION ALL BY NAME
    SELECT *, 2 AS part FROM changes JOIN latest USING (ip)
)
SELECT ip, change, make_timestamp(max(ended)) AS last_seen, sum(lines)::BIGINT AS session_length,
       flatten(list(urls ORDER BY part))[:10] AS clickstream,
       sum(success)::BIGINT AS success, sum(error)::BIGINT AS error, sum(other)::BIGINT AS other
FROM parts
GROUP BY ip, change
