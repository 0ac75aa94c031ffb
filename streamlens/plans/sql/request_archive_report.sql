-- uses: exported_records
SELECT agent, count(*) AS requests, count(*) FILTER (status // 100 = 2) AS success,
       count(*) FILTER (status // 100 = 5) AS failure, count(DISTINCT url) AS urls,
       count(*) / sum(count(*)) OVER () AS share
FROM exported_records
GROUP BY agent
