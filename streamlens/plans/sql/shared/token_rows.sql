-- uses: post_texts
WITH lists AS (
    SELECT post_id, lang, second, list_filter(string_split(text, ' '), lambda piece: piece <> '') AS tokens FROM post_texts
), pieces AS (
    SELECT post_id, lang, second, generate_subscripts(tokens, 1)::INT AS token_no, unnest(tokens) AS token FROM lists
)
SELECT *, length(regexp_replace(token, '[\x{10000}-\x{10FFFF}]', 'xx', 'g'))::INT AS units,
       CASE WHEN starts_with(token, '#') THEN 'hashtag' WHEN units > 4 THEN 'word' ELSE 'short' END AS kind
FROM pieces
