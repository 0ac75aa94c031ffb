-- uses: session_steps
SELECT from_url, to_url, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY from_url) AS share,
       avg(wait_us) / 1e6 AS mean_seconds
FROM session_steps
GROUP BY from_url, to_url
