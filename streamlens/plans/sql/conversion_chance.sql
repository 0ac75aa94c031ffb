-- uses: session_lines session_steps
-- arrivals holds the chance of first reaching a goal after exactly so many moves.
WITH RECURSIVE urls AS MATERIALIZED (
    SELECT url, count(*) AS requests, split_part(url, '?', 1) = '/checkout/done' AS is_goal FROM session_lines GROUP BY url
), arrivals(url, moves, chance) AS (
    SELECT url, 0, 1::DOUBLE FROM urls WHERE is_goal
    UNION ALL
    SELECT from_url, moves + 1, sum(chance / requests)
    FROM arrivals JOIN session_steps ON to_url = arrivals.url JOIN urls ON urls.url = from_url
    WHERE moves < 10 AND NOT is_goal
    GROUP BY from_url, moves
)
SELECT url, requests, coalesce(sum(chance), 0) AS chance FROM urls LEFT JOIN arrivals USING (url) GROUP BY url, requests
