-- uses: whole_sessions log_span
SELECT urls[1] AS entry_url, count(*) AS sessions, sum(lines)::BIGINT AS requests, sum(errors)::BIGINT AS errors
FROM whole_sessions
WHERE ended >= (SELECT (last_second // 10 * 10 + 10 - 1800) * 1000000 FROM log_span)
GROUP BY entry_url
