-- uses: whole_sessions
SELECT (2 ** floor(log2(lines)))::BIGINT AS length_band, count(*) AS sessions, sum(lines)::BIGINT AS requests,
       count(*) FILTER (errors > 0) AS with_errors, count(*) FILTER (list_unique(urls[:10]) < len(urls[:10])) AS with_revisits,
       avg(ended - began) / 1e6 AS mean_seconds
FROM whole_sessions
GROUP BY length_band
