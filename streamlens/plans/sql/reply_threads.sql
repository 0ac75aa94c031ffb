-- uses: first_posts
WITH RECURSIVE placed(post_id, root_id, depth) AS (
    SELECT post_id, post_id, 0 FROM first_posts
    WHERE reply_to_id IS NULL OR reply_to_id NOT IN (SELECT post_id FROM first_posts)
    UNION ALL
    SELECT reply.post_id, root_id, depth + 1 FROM placed JOIN first_posts reply ON reply.reply_to_id = placed.post_id
)
SELECT post_id, root_id, depth, nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS thread_posts
FROM first_posts LEFT JOIN placed USING (post_id)
