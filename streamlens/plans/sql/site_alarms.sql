-- uses: site_totals
WITH RECURSIVE breaches AS MATERIALIZED (
    SELECT * FROM site_totals WHERE success + failure > 100 AND 2 * failure > success
), alarms(site, tick, alarm_no) AS (
    SELECT site, min(tick), 1 FROM breaches GROUP BY site
    UNION ALL
    SELECT alarms.site, min(breaches.tick), alarm_no + 1
    FROM alarms JOIN breaches ON breaches.site = alarms.site AND breaches.tick > alarms.tick + 1800
    GROUP BY alarms.site, alarm_no
)
SELECT site, tick, alarm_no, success, failure FROM alarms JOIN breaches USING (site, tick)
