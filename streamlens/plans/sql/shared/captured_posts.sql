-- uses: post_texts
SELECT second + 1 AS tick, post_id, text, count(*) OVER (ORDER BY second) AS total_posts
FROM post_texts
QUALIFY total_posts - count(*) OVER (PARTITION BY second) <= 1000
