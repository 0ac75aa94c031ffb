-- uses: first_tokens log_lines
WITH requests AS (
    SELECT DISTINCT seq, 'https://' || site || url AS link, arrived AS requested FROM log_lines WHERE matched
)
SELECT post_id, token AS link,
       count(*) FILTER (requested >= arrived - 300000000 AND requested < arrived) AS requests_before,
       count(*) FILTER (requested >= arrived AND requested < arrived + 300000000) AS requests_after
FROM first_tokens LEFT JOIN requests ON requests.link = token
WHERE starts_with(token, 'https://')
GROUP BY post_id, token
