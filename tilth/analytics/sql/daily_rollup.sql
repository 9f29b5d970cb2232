SELECT ['device_day', 'device', 'day', 'all'][grouping(deviceid, local_day) + 1] AS grain,
       sensordescription, deviceid, local_day, count(*) AS readings, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, devicetimestamp::DATE AS local_day FROM ${valid_readings})
GROUP BY sensordescription, CUBE (deviceid, local_day)
