SELECT seq, deviceid, devicetimestamp, sensordescription, value, if(value < lo, 'low', 'high') AS side,
       last_value(if(valid, value, NULL) IGNORE NULLS) OVER (
           PARTITION BY deviceid, sensordescription ORDER BY devicetimestamp) AS last_valid
FROM ${ruled_readings}
QUALIFY NOT valid
