-- uses: captured_posts
SELECT * FROM captured_posts
