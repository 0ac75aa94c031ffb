-- uses: hashtag_ranks
SELECT hashtag, min(tick) AS first_tick, max(tick) AS last_tick, min(rank) AS best_rank, max(n) AS peak_n
FROM (SELECT *, tick - 10 * row_number() OVER (PARTITION BY hashtag ORDER BY tick) AS spell FROM hashtag_ranks WHERE rank <= 10)
GROUP BY hashtag, spell
