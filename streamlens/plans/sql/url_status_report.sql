-- uses: log_lines
SELECT site, split_part(url, '?', 1) AS path, count(*) AS requests, count(*) FILTER (succeeded) AS success,
       count(*) FILTER (failed) AS failure, count(*) FILTER (status = 404) AS not_found, count(DISTINCT ip) AS visitors,
       failure / nullif(success, 0) AS ratio
FROM log_lines
WHERE matched
GROUP BY site, path
