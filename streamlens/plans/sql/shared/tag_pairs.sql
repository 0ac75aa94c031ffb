-- uses: first_tokens
WITH tags AS (
    SELECT post_id, token, count(*) OVER (PARTITION BY token) AS posts FROM first_tokens WHERE starts_with(token, '#')
)
SELECT a.token AS hashtag_a, b.token AS hashtag_b, count(*) AS together, a.posts + b.posts - count(*) AS either
FROM tags a JOIN tags b ON a.post_id = b.post_id AND a.token < b.token
GROUP BY a.token, b.token, a.posts, b.posts
