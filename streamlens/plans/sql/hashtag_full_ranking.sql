-- uses: hashtag_ranks
SELECT * FROM hashtag_ranks
