-- uses: log_lines
WITH RECURSIVE addresses AS MATERIALIZED (
    SELECT ip, count(DISTINCT nullif(auth_user, '-')) AS accounts FROM log_lines WHERE matched GROUP BY ip
), logins AS MATERIALIZED (
    SELECT DISTINCT ip, auth_user FROM log_lines JOIN addresses USING (ip) WHERE auth_user <> '-' AND accounts <= 20
), reached(ip, other) AS (
    SELECT ip, ip FROM addresses
    UNION
    SELECT reached.ip, shared.ip
    FROM reached JOIN logins ON logins.ip = other JOIN logins shared ON shared.auth_user = logins.auth_user
)
SELECT ip, accounts, min(other) AS visitor, count(*) AS addresses FROM addresses JOIN reached USING (ip) GROUP BY ip, accounts
