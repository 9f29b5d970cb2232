WITH history AS ${first_readings}
SELECT *, 'history' AS source FROM history
UNION ALL BY NAME
SELECT *, 'feed' AS source
FROM ${first_feed_readings} ANTI JOIN history USING (deviceid, devicetimestamp, sensordescription)
