-- uses: tracked_sessions log_span
SELECT * EXCLUDE (first_ts, last_ts)
FROM tracked_sessions
WHERE epoch_us(last_ts) >= (SELECT (last_second // 10 * 10 + 10 - 1800) * 1000000 FROM log_span)
