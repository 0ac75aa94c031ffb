-- uses: session_lines
-- Each frequent sequence is extended by one URL, from the earliest place at which a session completes it.
WITH RECURSIVE clicks AS MATERIALIZED (
    SELECT ip, session, place, url FROM session_lines WHERE place <= 10
), needed AS MATERIALIZED (
    SELECT greatest(2, (count(*) + 99) // 100) AS sessions FROM clicks WHERE place = 1
), found(ip, session, path, n_urls, place) AS (
    SELECT ip, session, url, 1, min(place) FROM clicks GROUP BY ip, session, url
    UNION ALL
    SELECT ip, session, path || ' ' || url, n_urls + 1, min(clicks.place)
    FROM found JOIN clicks USING (ip, session)
    WHERE clicks.place > found.place
    GROUP BY ip, session, path, url, n_urls
    QUALIFY count(*) OVER (PARTITION BY path, url) >= (SELECT sessions FROM needed)
)
SELECT path, n_urls, count(*) AS support FROM found WHERE n_urls > 1 GROUP BY path, n_urls
