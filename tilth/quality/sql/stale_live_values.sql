WITH ruled AS ${ruled_readings},
pairs AS (
    SELECT *, unnest((SELECT list(sensordescription) FROM range_rules)) AS sensordescription
    FROM (SELECT deviceid, max(devicetimestamp) AS live_time FROM ${first_readings} GROUP BY ALL)
), last_valid AS (
    SELECT deviceid, sensordescription, max(devicetimestamp) AS last_valid_time,
           arg_max(value, devicetimestamp) AS last_valid_value
    FROM ruled WHERE valid GROUP BY ALL
)
SELECT deviceid, sensordescription, live_time, last_valid_time, last_valid_value,
       count(*) FILTER (WHERE devicetimestamp > coalesce(last_valid_time, '-infinity')) AS rejected_since
FROM pairs
LEFT JOIN last_valid USING (deviceid, sensordescription)
LEFT JOIN ruled USING (deviceid, sensordescription)
WHERE last_valid_time IS NULL OR last_valid_time < live_time
GROUP BY ALL
