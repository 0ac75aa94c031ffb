-- Every row with its fields; they are null for a malformed line. arrived and logged are epoch microseconds.
WITH matches AS (
    SELECT *, regexp_extract(
        line, '^([^\s\v]+) ([^\s\v]+) ([^\s\v]+) \[([^\]]+)\] "([^"]*)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"$',
        ['ip', 'ident', 'auth_user', 'time', 'request', 'status', 'bytes', 'referrer', 'agent']) AS found
    FROM access_log
), fields AS (
    SELECT seq, site, line, arrival_ts, coalesce(found.ip <> '', false) AS matched,
           unnest(CASE WHEN found.ip <> '' THEN found END)
    FROM matches
)
SELECT * REPLACE (status::INT AS status, try_cast(bytes AS BIGINT) AS bytes),
       epoch_us(arrival_ts) AS arrived,
       arrived // 1000000 AS second,
       CASE WHEN regexp_full_match(time, '\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4}')
            THEN epoch_us(try_strptime(time, '%d/%b/%Y:%H:%M:%S %z')) END AS logged,
       string_split(rtrim(request, ' '), ' ') AS pieces,
       CASE WHEN matched THEN coalesce(pieces[2], '[error]') END AS url,
       translate(regexp_extract(referrer, '://([^/?#:]*)', 1),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
       CASE status[1] WHEN '2' THEN 'Success' WHEN '5' THEN 'Failure' ELSE 'Other' END AS status_class,
       status_class = 'Success' AS succeeded,
       status_class = 'Failure' AS failed
FROM fields
