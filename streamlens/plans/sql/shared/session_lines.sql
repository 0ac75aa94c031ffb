-- uses: log_lines
-- Well-formed lines with their session's number and their place in it.
WITH paused AS (
    SELECT *, arrived - lag(arrived) OVER (PARTITION BY ip ORDER BY arrived, seq) AS pause FROM log_lines WHERE matched
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY ip ORDER BY arrived) AS session FROM paused
)
SELECT *, row_number() OVER (PARTITION BY ip, session ORDER BY arrived, seq) AS place FROM numbered
