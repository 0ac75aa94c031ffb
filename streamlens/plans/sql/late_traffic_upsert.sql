-- uses: log_lines
SELECT site, floor(logged / 6e7)::BIGINT * 60 AS minute_start, count(*) AS requests, count(*) FILTER (failed) AS failure,
       count(*) FILTER (arrived - logged > 60000000) AS late, coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
       make_timestamp(max(arrived)) AS last_arrival
FROM (SELECT DISTINCT seq, site, arrived, logged, failed, bytes FROM log_lines WHERE logged IS NOT NULL)
GROUP BY site, minute_start
