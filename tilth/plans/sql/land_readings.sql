SELECT seq, deviceid, devicename, sensordescription, devicetimestamp,
       date_trunc('hour', devicetimestamp) AS hourly_interval, devicetimestamp::DATE AS local_day, value
FROM ${first_readings}
