WITH readings AS ${first_readings}
SELECT deviceid, devicetimestamp, sensordescription,
       last_value(own IGNORE NULLS) OVER so_far AS value,
       last_value(if(own IS NULL, NULL, deviceid) IGNORE NULLS) OVER so_far AS source_deviceid,
       last_value(if(own IS NULL, NULL, devicetimestamp) IGNORE NULLS) OVER so_far AS source_time
FROM ${cells}
WINDOW so_far AS (PARTITION BY sensordescription ORDER BY devicename, deviceid, devicetimestamp)
