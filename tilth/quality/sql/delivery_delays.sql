SELECT deviceid, count(*) AS readings, min(delay) AS min_seconds,
       quantile_cont(delay, 0.5) AS p50_seconds, quantile_cont(delay, 0.99) AS p99_seconds,
       max(delay) AS max_seconds
FROM (
    SELECT DISTINCT seq, deviceid, (epoch_us(receivedat) - epoch_us(devicetimestamp)) / 1e6 AS delay
    FROM reading_feed
    WHERE deviceid IS NOT NULL AND devicetimestamp IS NOT NULL
)
GROUP BY deviceid
