-- uses: post_texts
SELECT (second // 600 + 1) * 600000 AS batch_ms,
       unnest(string_split(regexp_replace(text || chr(10), '\r\n?', chr(10), 'g'), chr(10))[:-2]) AS line
FROM post_texts
