-- uses: feed_messages
WITH timed AS (
    SELECT *, epoch_us(arrival_ts) // 60000000 * 60 + 60 AS tick FROM feed_messages
), ticks AS (
    SELECT unnest(generate_series(min(tick), max(tick), 60)) AS tick FROM timed
), minutes AS (
    SELECT tick, count(kind) AS messages, count(*) FILTER (kind = 'post') AS posts,
           count(*) FILTER (kind = 'delete') AS deletes, count(*) FILTER (kind IN ('broken', 'unknown')) AS rejected,
           coalesce(sum(missed) FILTER (kind = 'limit'), 0)::BIGINT AS missed
    FROM ticks LEFT JOIN timed USING (tick)
    GROUP BY tick
)
SELECT *, posts / nullif(posts + missed, 0) AS coverage FROM minutes
