SELECT * FROM ${usable_readings}
QUALIFY seq = min(seq) OVER (PARTITION BY deviceid, devicetimestamp, sensordescription)
