-- uses: tracked_sessions log_span
SELECT ip, first_ts, last_ts, session_length,
       CASE WHEN expiry <= (SELECT last_second + 900 FROM log_span) THEN expiry END AS expired_tick
FROM (SELECT *, (epoch_us(last_ts) + 1800000000) // 10000000 * 10 + 10 AS expiry FROM tracked_sessions)
