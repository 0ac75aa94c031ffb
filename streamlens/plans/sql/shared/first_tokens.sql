-- uses: first_posts
-- The distinct pieces of each post's first delivery.
SELECT DISTINCT post_id, author_id, epoch_us(arrival_ts) AS arrived, unnest(string_split(text, ' ')) AS token
FROM first_posts
