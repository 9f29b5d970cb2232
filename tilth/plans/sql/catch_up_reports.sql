WITH labels AS (
    SELECT deviceid, path[len('Tanks/' || devicename || '/HourlyData/') + 1:] AS label,
           split_part(label, ' - ', 1) AS start
    FROM devices JOIN stored_documents ON starts_with(path, 'Tanks/' || devicename || '/HourlyData/')
), cursors AS (
    SELECT deviceid, max(try_strptime(start, '%Y-%m-%dT%H:%M:%S')) AS since
    FROM labels
    WHERE NOT contains(label, '/')
      AND strftime(try_strptime(start, '%Y-%m-%dT%H:%M:%S'), '%Y-%m-%dT%H:%M:%S') = start
    GROUP BY deviceid
), readings AS (
    SELECT * EXCLUDE (since) FROM ${first_readings} LEFT JOIN cursors USING (deviceid)
    WHERE since IS NULL OR devicetimestamp >= since
), cleaned AS ${cleaned_across_devices},
reports AS (
    SELECT 'hourly' AS kind, deviceid, devicename, hourly_interval AS report_time, sensordescription,
           mean_value AS value
    FROM ${hourly_means}
    UNION ALL
    SELECT 'live', * FROM ${latest_cells}
)
SELECT kind, deviceid, devicename, since, report_time, sensordescription, value
FROM reports LEFT JOIN cursors USING (deviceid)
