-- uses: monitor_ticks log_lines
WITH pages AS (
    SELECT tick, site, url, count(*) FILTER (failed) AS failure, count(*) AS requests
    FROM (SELECT tick FROM monitor_ticks WHERE action = 'alarm') JOIN log_lines ON second >= tick - 300 AND second < tick
    WHERE matched
    GROUP BY tick, site, url
)
SELECT tick, row_number() OVER (PARTITION BY tick ORDER BY failure DESC, site, url)::INT AS rank, site, url, failure, requests
FROM pages
WHERE failure > 0
QUALIFY rank <= 10
