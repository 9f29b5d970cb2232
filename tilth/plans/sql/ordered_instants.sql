SELECT *, row_number() OVER (ORDER BY devicename, deviceid, devicetimestamp) AS position,
       row_number() OVER (PARTITION BY deviceid ORDER BY devicetimestamp) AS device_position
FROM (SELECT DISTINCT deviceid, devicename, devicetimestamp FROM ${first_readings})
