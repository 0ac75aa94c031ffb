-- uses: log_lines
WITH scoped AS (
    SELECT *, unnest(['site', 'tenant', 'all']) AS scope, unnest([site, coalesce(tenant, '(none)'), 'all']) AS name
    FROM (SELECT DISTINCT seq, site, second, ip, failed, bytes FROM log_lines WHERE matched) LEFT JOIN sites USING (site)
)
SELECT scope, name, second // 3600 * 3600 AS hour_start, count(*) AS requests, count(*) FILTER (failed) AS failure,
       coalesce(sum(bytes), 0)::BIGINT AS total_bytes, count(DISTINCT ip) AS visitors
FROM scoped
GROUP BY scope, name, hour_start
