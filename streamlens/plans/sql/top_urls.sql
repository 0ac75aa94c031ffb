-- uses: url_ranks
SELECT * FROM url_ranks
