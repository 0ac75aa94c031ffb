-- uses: referrer_ranks
SELECT * FROM referrer_ranks
