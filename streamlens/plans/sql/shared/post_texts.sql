-- Every delivery that has a text, with its length in UTF-16 units.
SELECT post_id, coalesce(lang, 'und') AS lang, text, epoch_us(arrival_ts) // 1000000 AS second,
       length(regexp_replace(text, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) AS units
FROM posts
WHERE text IS NOT NULL
