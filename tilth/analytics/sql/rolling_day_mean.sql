WITH means AS ${valid_hourly_means}
SELECT means.*, avg(means.mean_value) OVER last_day AS rolling_mean,
       count(*) OVER last_day AS hours_present, day_before
FROM means
LEFT JOIN (
    SELECT deviceid, sensordescription, hourly_interval + INTERVAL 24 HOUR AS hourly_interval,
           mean_value AS day_before
    FROM means
) USING (deviceid, sensordescription, hourly_interval)
WINDOW last_day AS (
    PARTITION BY deviceid, sensordescription ORDER BY hourly_interval
    RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW)
