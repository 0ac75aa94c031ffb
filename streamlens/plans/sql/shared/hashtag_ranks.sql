-- uses: token_rows
WITH windows AS (
    SELECT token AS hashtag, unnest(generate_series(second // 10 * 10 + 10, second + 300, 10)) AS tick
    FROM token_rows WHERE kind = 'hashtag'
)
SELECT tick, hashtag, count(*) AS n, row_number() OVER (PARTITION BY tick ORDER BY count(*) DESC, hashtag)::INT AS rank
FROM windows
GROUP BY tick, hashtag
