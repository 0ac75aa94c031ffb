-- uses: site_totals
WITH totals AS (
    SELECT site, tick, success + failure AS total,
           total <> lag(total, 1, 0) OVER (PARTITION BY site ORDER BY tick) AS changed
    FROM site_totals
), aged AS (
    SELECT *, coalesce(max(tick) FILTER (changed) OVER so_far, min(tick) OVER so_far - 1) AS changed_at
    FROM totals
    WINDOW so_far AS (PARTITION BY site ORDER BY tick)
)
SELECT site, min(tick) AS first_tick, max(tick) AS last_tick, total
FROM aged
WHERE tick - changed_at > 30
GROUP BY site, changed_at, total
