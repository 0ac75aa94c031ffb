-- The epoch seconds of the log's earliest and latest arrival.
SELECT epoch_us(min(arrival_ts)) // 1000000 AS first_second, epoch_us(max(arrival_ts)) // 1000000 AS last_second
FROM access_log
