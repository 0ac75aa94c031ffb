-- Each distinct feed message with its kind and typed fields.
WITH documents AS (
    SELECT DISTINCT feed_seq, arrival_ts, payload, CASE WHEN json_valid(payload) THEN payload END AS message FROM post_feed
), fields AS (
    SELECT *,
        CASE WHEN json_type(message, '$.id') LIKE '%BIGINT' THEN try_cast(message ->> '$.id' AS BIGINT) END AS post_id,
        CASE WHEN json_type(message, '$.user.id') LIKE '%BIGINT' THEN try_cast(message ->> '$.user.id' AS BIGINT) END
            AS author_id,
        CASE WHEN json_type(message, '$.delete.id') LIKE '%BIGINT' THEN try_cast(message ->> '$.delete.id' AS BIGINT) END
            AS deleted_id,
        CASE WHEN json_type(message, '$.limit.missed') LIKE '%BIGINT' THEN try_cast(message ->> '$.limit.missed' AS BIGINT) END
            AS missed,
        CASE WHEN json_type(message, '$.created_at') = 'VARCHAR' THEN message ->> '$.created_at' END AS written,
        CASE WHEN json_type(message, '$.lang') = 'VARCHAR' THEN message ->> '$.lang' END AS lang,
        CASE WHEN json_type(message, '$.text') = 'VARCHAR' THEN message ->> '$.text' END AS text
    FROM documents
)
SELECT *,
       CASE WHEN regexp_full_match(written, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(written, '%Y-%m-%dT%H:%M:%SZ') END AS created_at,
       CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'blank'
            WHEN json_type(message) IS DISTINCT FROM 'OBJECT' THEN 'broken'
            WHEN post_id IS NOT NULL THEN 'post'
            WHEN deleted_id IS NOT NULL THEN 'delete'
            WHEN missed IS NOT NULL THEN 'limit'
            ELSE 'unknown' END AS kind
FROM fields
