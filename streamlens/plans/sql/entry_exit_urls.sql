-- uses: whole_sessions
SELECT url, count(*) FILTER (is_entry) AS entries, count(*) FILTER (NOT is_entry) AS exits,
       count(*) FILTER (is_entry AND lines = 1) AS bounces, bounces / nullif(entries, 0) AS bounce_rate
FROM (SELECT lines, unnest([urls[1], urls[-1]]) AS url, unnest([true, false]) AS is_entry FROM whole_sessions)
GROUP BY url
