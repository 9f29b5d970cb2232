-- Hourly means of `cleaned`.
SELECT deviceid, devicename, hourly_interval,
       strftime(hourly_interval, '%Y-%m-%dT%H:%M:%S - ')
           || strftime(hourly_interval + INTERVAL 1 HOUR, '%H:%M:%S') AS hour_label,
       sensordescription, avg(value) AS mean_value
FROM (SELECT *, date_trunc('hour', devicetimestamp) AS hourly_interval FROM cleaned)
GROUP BY ALL
