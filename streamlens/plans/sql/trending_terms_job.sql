-- uses: token_rows
WITH windows AS (
    SELECT kind, token,
           unnest(generate_series(second // 10 * 10 + 10, second + 300, 10)) AS tick
    FROM token_rows WHERE kind <> 'short'
)
SELECT tick, kind, row_number() OVER (PARTITION BY tick, kind ORDER BY count(*) DESC, token)::INT AS rank,
       token, count(*) AS n
FROM windows
GROUP BY tick, kind, token
QUALIFY rank <= 10
