-- uses: log_lines
SELECT seq, site, matched, make_timestamp(coalesce(logged, arrived)) AS ts,
       ip, ident, auth_user, request, status, bytes, referrer, agent
FROM log_lines
