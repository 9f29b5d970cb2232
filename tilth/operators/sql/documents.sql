-- Hourly and live documents of `cleaned`.
WITH fields AS (
    SELECT devicename, deviceid, hour_label, sensordescription, mean_value AS value
    FROM ${hourly_means}
    UNION ALL
    SELECT devicename, deviceid, NULL, sensordescription, value FROM ${latest_cells}
), bodies AS (
    SELECT devicename, deviceid, hour_label,
           '{' || coalesce(string_agg(member, ',' ORDER BY sensordescription), '') || '}' AS body
    FROM ${json_members}
    GROUP BY ALL
)
SELECT 'Tanks/' || devicename || coalesce('/HourlyData/' || hour_label, '/LiveData') AS path,
       arg_max(body, deviceid) AS body, devicename, hour_label
FROM bodies
GROUP BY devicename, hour_label
