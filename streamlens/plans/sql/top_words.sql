-- uses: token_rows
WITH windows AS (
    SELECT token AS word,
           unnest(generate_series(second // 10 * 10 + 10, second + 300, 10)) AS tick
    FROM token_rows WHERE kind = 'word'
)
SELECT tick, row_number() OVER (PARTITION BY tick ORDER BY count(*) DESC, word)::INT AS rank,
       word, count(*) AS n
FROM windows
GROUP BY tick, word
QUALIFY rank <= 10
