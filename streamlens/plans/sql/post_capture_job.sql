-- uses: captured_posts
SELECT tick * 1000 AS batch_ms,
       unnest(string_split(regexp_replace(text || chr(10), '\r\n?', chr(10), 'g'), chr(10))[:-2]) AS line,
       total_posts
FROM captured_posts
