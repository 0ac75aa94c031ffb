-- uses: hashtag_ranks
SELECT tick, rank, hashtag, n FROM hashtag_ranks WHERE rank <= 10
