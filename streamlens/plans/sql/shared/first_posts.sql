-- Each post's first delivery.
SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY arrival_ts) = 1
