-- uses: log_lines
SELECT seq, site, 'stored' AS outcome, make_timestamp(logged) AS event_ts, ip, url, status
FROM log_lines WHERE logged IS NOT NULL
UNION
SELECT seq, site,
       CASE WHEN trim(coalesce(line, ''), ' ') = '' THEN 'blank' WHEN NOT matched THEN 'malformed' ELSE 'bad_time' END,
       NULL, NULL, NULL, NULL
FROM log_lines WHERE logged IS NULL
