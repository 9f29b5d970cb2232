WITH readings AS ${first_readings}
SELECT deviceid, devicetimestamp, sensordescription,
       last_value(own IGNORE NULLS) OVER so_far AS value,
       (epoch_us(devicetimestamp)
           - max(if(own IS NULL, NULL, epoch_us(devicetimestamp))) OVER so_far) / 1e6 AS age_seconds
FROM ${cells}
WINDOW so_far AS (PARTITION BY deviceid, sensordescription ORDER BY devicetimestamp)
QUALIFY count(own) OVER (PARTITION BY deviceid, sensordescription) > 0
