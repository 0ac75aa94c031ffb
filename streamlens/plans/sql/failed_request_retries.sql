-- uses: log_lines
SELECT failure.seq, failure.site, failure.ip, failure.url, retry.seq AS retry_seq, retry.arrived - failure.arrived AS wait_us
FROM (SELECT * FROM log_lines WHERE failed) failure
LEFT JOIN (SELECT * FROM log_lines WHERE succeeded) retry
  ON retry.site = failure.site AND retry.ip = failure.ip AND retry.url = failure.url
 AND (retry.arrived, retry.seq) > (failure.arrived, failure.seq) AND retry.arrived <= failure.arrived + 300000000
QUALIFY row_number() OVER (PARTITION BY failure.seq ORDER BY retry.arrived, retry.seq) = 1
