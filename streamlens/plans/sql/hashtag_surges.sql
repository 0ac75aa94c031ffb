-- uses: first_tokens
WITH windows AS (
    SELECT token AS hashtag, arrived // 1000000 AS second,
           unnest(generate_series(arrived // 60000000 * 60 + 60, arrived // 1000000 + 600, 60)) AS tick
    FROM first_tokens WHERE starts_with(token, '#')
), counts AS (
    SELECT tick, hashtag, count(*) FILTER (second >= tick - 300) AS n, count(*) FILTER (second < tick - 300) AS previous
    FROM windows GROUP BY tick, hashtag
)
SELECT tick, row_number() OVER (PARTITION BY tick ORDER BY n - previous DESC, hashtag)::INT AS rank, hashtag, n, previous
FROM counts
WHERE n > previous
QUALIFY rank <= 10
