SELECT deviceid, hourly_interval, sensordescription,
       shared.mean_value AS global_mean, own.mean_value AS device_mean
FROM ${hourly_report} AS shared
JOIN ${hourly_report_device} AS own USING (deviceid, hourly_interval, sensordescription)
WHERE global_mean IS DISTINCT FROM device_mean AND (abs(global_mean - device_mean) <= 1e-9) IS NOT TRUE
