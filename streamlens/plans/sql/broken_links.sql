-- uses: log_lines
SELECT site, split_part(url, '?', 1) AS path, referrer, count(*) AS requests, count(DISTINCT ip) AS visitors,
       make_timestamp(max(arrived)) AS last_ts,
       host = translate(site, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS internal
FROM log_lines
WHERE status = 404 AND referrer NOT IN ('', '-')
GROUP BY site, path, referrer, host
