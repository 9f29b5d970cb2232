-- One row per instant and description of `readings`, with its own value if it has one.
SELECT devicename, deviceid, devicetimestamp, sensordescription, value AS own
FROM (
    SELECT *, unnest((SELECT list(DISTINCT sensordescription) FROM readings)) AS sensordescription
    FROM (SELECT DISTINCT devicename, deviceid, devicetimestamp FROM readings)
)
LEFT JOIN readings USING (devicename, deviceid, devicetimestamp, sensordescription)
