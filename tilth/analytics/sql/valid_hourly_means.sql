SELECT deviceid, sensordescription, date_trunc('hour', devicetimestamp) AS hourly_interval,
       avg(value) AS mean_value
FROM ${valid_readings}
GROUP BY ALL
