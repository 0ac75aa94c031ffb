-- uses: post_texts
SELECT lang, tick, sum(count(*)) OVER so_far::BIGINT AS total_posts,
       sum(sum(units)) OVER so_far / sum(count(*)) OVER so_far AS mean_length, max(max(units)) OVER so_far AS max_length
FROM (SELECT *, second // 60 * 60 + 60 AS tick FROM post_texts)
GROUP BY lang, tick
WINDOW so_far AS (PARTITION BY lang ORDER BY tick)
