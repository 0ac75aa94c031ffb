-- uses: session_lines whole_sessions
WITH visits AS (
    SELECT ip, count(*) AS sessions, sum(lines)::BIGINT AS requests, max(lines) AS longest_session,
           sum(ended - began) / 1e6 AS active_seconds, make_timestamp(max(ended)) AS last_ts
    FROM whole_sessions GROUP BY ip
), breadth AS (
    SELECT ip, count(DISTINCT site) AS sites FROM session_lines GROUP BY ip
), agents AS (
    SELECT ip, agent AS top_agent FROM session_lines GROUP BY ip, agent
    QUALIFY row_number() OVER (PARTITION BY ip ORDER BY count(*) DESC, agent) = 1
)
SELECT ip, sessions, requests, sites, longest_session, active_seconds, last_ts, top_agent
FROM visits JOIN breadth USING (ip) JOIN agents USING (ip)
