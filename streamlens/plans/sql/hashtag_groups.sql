-- uses: tag_pairs
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([hashtag_a, hashtag_b]) AS here, unnest([hashtag_b, hashtag_a]) AS there
    FROM tag_pairs WHERE together >= 2 AND 20 * together >= either
), reached(hashtag, other) AS (
    SELECT here, here FROM links
    UNION
    SELECT hashtag, there FROM reached JOIN links ON here = other
)
SELECT hashtag, min(other) AS group_name, count(*) AS group_size FROM reached GROUP BY hashtag
