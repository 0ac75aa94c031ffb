-- uses: feed_messages
SELECT post_id, feed_seq, text, make_timestamp(epoch_us(min(arrival_ts) OVER (PARTITION BY post_id))) AS first_arrival,
       count(*) OVER (PARTITION BY post_id) AS messages
FROM feed_messages
WHERE kind = 'post' AND post_id NOT IN (SELECT deleted_id FROM feed_messages WHERE kind = 'delete')
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY arrival_ts DESC, feed_seq DESC) = 1
