-- uses: session_lines whole_sessions
WITH running AS (
    SELECT ip, session, place, second // 10 * 10 + 10 AS tick, count(*) FILTER (succeeded) OVER so_far AS success,
           count(*) FILTER (failed) OVER so_far AS error
    FROM session_lines
    WINDOW so_far AS (PARTITION BY ip, session ORDER BY place)
    QUALIFY place = max(place) OVER (PARTITION BY ip, tick)
)
SELECT ip, tick, make_timestamp(began) AS first_ts, place AS session_length, opening[:place] AS clickstream,
       success, error, place - success - error AS other
FROM running JOIN (SELECT ip, session, began, urls[:10] AS opening FROM whole_sessions) USING (ip, session)
