-- uses: monitor_ticks
SELECT min(tick) AS first_tick, max(tick) AS last_tick, first(tick ORDER BY failure DESC, tick) AS peak_tick,
       max(failure) AS peak_failure, count(*) FILTER (action = 'alarm') AS alarms
FROM (SELECT *, tick - row_number() OVER (ORDER BY tick) AS incident FROM monitor_ticks WHERE action IN ('alarm', 'suppressed'))
GROUP BY incident
