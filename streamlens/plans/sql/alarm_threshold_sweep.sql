-- uses: site_totals
WITH RECURSIVE judged AS MATERIALIZED (
    SELECT site, ratio_percent, tick, success + failure > 100 AND 100 * failure > ratio_percent * success AS breach
    FROM (SELECT *, unnest([10, 25, 50, 100]) AS ratio_percent FROM site_totals)
), settings AS MATERIALIZED (
    SELECT site, ratio_percent, unnest([300, 1800, 3600]) AS cooldown,
           count(*) FILTER (breach) AS breach_ticks, min(tick) FILTER (breach) AS first_breach
    FROM judged GROUP BY site, ratio_percent
), raised(site, ratio_percent, cooldown, tick) AS (
    SELECT site, ratio_percent, cooldown, first_breach FROM settings
    UNION ALL
    SELECT site, ratio_percent, cooldown, min(judged.tick)
    FROM raised JOIN judged USING (site, ratio_percent)
    WHERE breach AND judged.tick > raised.tick + cooldown
    GROUP BY site, ratio_percent, cooldown
)
SELECT site, ratio_percent, cooldown, breach_ticks, count(tick) AS alarms, max(tick) AS last_alarm
FROM settings JOIN raised USING (site, ratio_percent, cooldown)
GROUP BY site, ratio_percent, cooldown, breach_ticks
