-- uses: log_lines
SELECT seq, parts[1] AS method, parts[2] AS strict_url, parts[3] AS protocol, url, status_class
FROM (SELECT *, CASE WHEN len(pieces) = 3 THEN pieces ELSE ['[error]', '[error]', '[error]'] END AS parts FROM log_lines)
WHERE matched
