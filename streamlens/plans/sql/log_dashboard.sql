-- uses: log_lines log_span
WITH ticks AS (
    SELECT unnest(generate_series(first_second // 60 * 60 + 60, last_second + 60, 60)) AS tick FROM log_span
), recent AS (
    SELECT tick, second >= tick - 300 AS in_window, ip, referrer, succeeded, failed
    FROM ticks LEFT JOIN log_lines ON second >= tick - 1800 AND second < tick
), leaders AS (
    SELECT tick, referrer AS top_referrer FROM recent WHERE in_window AND referrer NOT IN ('', '-')
    GROUP BY tick, referrer
    QUALIFY row_number() OVER (PARTITION BY tick ORDER BY count(*) DESC, referrer) = 1
), totals AS (
    SELECT tick, count(*) FILTER (in_window) AS n_lines, count(*) FILTER (in_window AND succeeded) AS success,
           count(*) FILTER (in_window AND failed) AS failure, count(DISTINCT ip) AS live_sessions
    FROM recent GROUP BY tick
)
SELECT tick, n_lines, success, failure,
       CASE WHEN success + failure <= 100 THEN 'insufficient' WHEN 2 * failure > success THEN 'breach' ELSE 'ok' END
           AS verdict,
       top_referrer, live_sessions
FROM totals LEFT JOIN leaders USING (tick)
