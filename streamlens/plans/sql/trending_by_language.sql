-- uses: token_rows
WITH windows AS (
    SELECT lang, kind, token,
           unnest(generate_series(second // 10 * 10 + 10, second + 300, 10)) AS tick
    FROM token_rows WHERE kind <> 'short'
)
SELECT lang, tick, kind, row_number() OVER (PARTITION BY lang, tick, kind ORDER BY count(*) DESC, token)::INT AS rank,
       token, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY lang, tick, kind) AS share
FROM windows
GROUP BY lang, tick, kind, token
QUALIFY rank <= 10
