-- uses: monitor_ticks session_lines
WITH lines AS (
    SELECT *, place = max(place) OVER (PARTITION BY ip, session) AS is_last FROM session_lines
)
SELECT tick, count(DISTINCT (ip, session)) AS active, count(DISTINCT (ip, session)) FILTER (failed) AS hit,
       count(*) FILTER (failed AND is_last) AS lost
FROM (SELECT tick FROM monitor_ticks WHERE action = 'alarm') JOIN lines ON second >= tick - 300 AND second < tick
GROUP BY tick
