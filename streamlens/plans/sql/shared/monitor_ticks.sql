-- uses: site_totals
-- The error monitor over all sites together.
WITH RECURSIVE totals AS (
    SELECT tick, sum(success)::BIGINT AS success, sum(failure)::BIGINT AS failure FROM site_totals GROUP BY tick
), judged AS MATERIALIZED (
    SELECT *, success + failure > 100 AND 2 * failure > success AS breach,
           success + failure <> lag(success + failure, 1, 0) OVER (ORDER BY tick) AS changed
    FROM totals
), alarms(tick) AS (
    SELECT min(tick) FROM judged WHERE breach
    UNION ALL
    SELECT (SELECT min(judged.tick) FROM judged WHERE breach AND judged.tick > alarms.tick + 1800)
    FROM alarms WHERE tick IS NOT NULL
)
SELECT tick, success, failure, failure / nullif(success, 0) AS ratio,
       CASE WHEN tick IN (SELECT tick FROM alarms) THEN 'alarm' WHEN breach THEN 'suppressed'
            WHEN success + failure > 100 THEN 'ok' ELSE 'insufficient' END AS action,
       tick - coalesce(max(tick) FILTER (changed) OVER (ORDER BY tick), min(tick) OVER () - 1) > 30 AS stalled
FROM judged
