-- uses: log_lines log_span referrer_ranks
WITH seconds AS (
    SELECT second + 1 AS tick, max(arrived) AS arrived, count(*) FILTER (succeeded) AS success,
           count(*) FILTER (failed) AS failure
    FROM log_lines GROUP BY ALL
), totals AS (
    SELECT tick, max(arrived) OVER (ORDER BY tick) AS arrived,
           coalesce(sum(success) OVER recent, 0)::BIGINT AS success,
           coalesce(sum(failure) OVER recent, 0)::BIGINT AS failure
    FROM (SELECT unnest(generate_series(first_second + 1, last_second + 600)) AS tick FROM log_span)
    LEFT JOIN seconds USING (tick)
    WINDOW recent AS (ORDER BY tick ROWS 299 PRECEDING)
), changes AS (
    SELECT *, success + failure <> lag(success + failure, 1, 0) OVER (ORDER BY tick) AS changed FROM totals
), judged AS (
    SELECT *, tick - coalesce(max(tick) FILTER (changed) OVER (ORDER BY tick), min(tick) OVER () - 1) > 30 AS stalled
    FROM changes
)
SELECT tick, make_timestamp(arrived) AS last_arrival, success, failure, stalled, coalesce(ranked, []) AS top_referrers
FROM judged
LEFT JOIN (SELECT tick, list(referrer ORDER BY rank) AS ranked FROM referrer_ranks GROUP BY tick) USING (tick)
WHERE (tick - 30) * 1000000 > arrived
