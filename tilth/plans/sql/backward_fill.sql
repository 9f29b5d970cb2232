WITH readings AS ${first_readings}
SELECT deviceid, devicetimestamp, sensordescription,
       last_value(own IGNORE NULLS) OVER backwards AS value,
       last_value(if(own IS NULL, NULL, deviceid) IGNORE NULLS) OVER backwards AS source_deviceid,
       last_value(if(own IS NULL, NULL, devicetimestamp) IGNORE NULLS) OVER backwards AS source_time
FROM ${cells}
WINDOW backwards AS (
    PARTITION BY sensordescription ORDER BY devicename DESC, deviceid DESC, devicetimestamp DESC)
