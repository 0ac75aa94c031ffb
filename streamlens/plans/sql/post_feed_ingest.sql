-- uses: feed_messages
SELECT feed_seq, post_id, created_at, author_id, lang, text FROM feed_messages WHERE kind = 'post'
