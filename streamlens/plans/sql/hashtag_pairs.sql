-- uses: tag_pairs
SELECT hashtag_a, hashtag_b, together, together / either AS overlap FROM tag_pairs
