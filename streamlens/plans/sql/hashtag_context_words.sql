-- uses: first_tokens
SELECT tag.token AS hashtag, row_number() OVER (PARTITION BY tag.token ORDER BY count(*) DESC, other.token)::INT AS rank,
       other.token AS word, count(*) AS n
FROM first_tokens tag JOIN first_tokens other USING (post_id)
WHERE starts_with(tag.token, '#') AND NOT starts_with(other.token, '#')
  AND length(regexp_replace(other.token, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) > 4
GROUP BY tag.token, other.token
QUALIFY rank <= 10
