SELECT seq, devicename, deviceid, sensordescription, value, devicetimestamp
FROM sensordata
JOIN sensors USING (sensorid)
JOIN devicedata USING (dataid)
JOIN devices USING (deviceid)
