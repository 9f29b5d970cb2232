SELECT deviceid, sensordescription, hour(devicetimestamp)::INTEGER AS hour_of_day, count(*) AS readings,
       quantile_cont(value, 0.1) AS p10, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.9) AS p90
FROM ${valid_readings}
GROUP BY ALL
