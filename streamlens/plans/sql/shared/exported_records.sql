-- uses: log_lines
SELECT coalesce(url, 'error') AS url, coalesce(status, 0) AS status, coalesce(agent, 'error') AS agent FROM log_lines
