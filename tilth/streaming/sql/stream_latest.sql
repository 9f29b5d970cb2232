WITH readings AS (
    SELECT *, max(devicetimestamp) OVER (PARTITION BY deviceid) AS live_time
    FROM ${first_feed_readings} LEFT JOIN range_rules USING (sensordescription)
)
SELECT deviceid, devicename, sensordescription, live_time AS devicetimestamp,
       CASE WHEN lo IS NULL THEN max(value) FILTER (WHERE readings.devicetimestamp = live_time)
            ELSE coalesce(arg_max(value, readings.devicetimestamp) FILTER (WHERE value BETWEEN lo AND hi), 0)
       END AS value
FROM readings
GROUP BY deviceid, devicename, sensordescription, live_time, lo
