-- uses: post_texts
SELECT second + 1 AS tick, count(*) AS batch_posts, max(units) AS batch_max,
       sum(count(*)) OVER (ORDER BY second)::BIGINT AS total_posts, max(max(units)) OVER (ORDER BY second) AS max_length
FROM post_texts
GROUP BY second
