SELECT DISTINCT seq, devicename, deviceid, sensordescription, value, devicetimestamp, receivedat
FROM reading_feed
JOIN sensors USING (sensorid)
JOIN devices USING (deviceid)
