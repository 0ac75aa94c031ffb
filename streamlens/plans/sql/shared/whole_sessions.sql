-- uses: session_lines
SELECT ip, session, min(arrived) AS began, max(arrived) AS ended, count(*) AS lines,
       list(url ORDER BY place) AS urls, count(*) FILTER (failed) AS errors,
       arg_min(site, place) AS first_site, arg_min(host, place) AS first_host
FROM session_lines
GROUP BY ip, session
