-- uses: first_posts
SELECT post_id, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts, make_timestamp(epoch_us(created_at)) AS created_at,
       author_id, lang, text, reply_to_id
FROM first_posts
