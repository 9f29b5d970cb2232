WITH revised AS (
    WITH readings AS ${combined_readings},
    cleaned AS ${cleaned_within_devices}
    SELECT * FROM ${hourly_means}
)
SELECT deviceid, hourly_interval, sensordescription, revised.mean_value, stored.mean_value AS old_mean,
       CASE WHEN stored.hour_label IS NULL THEN 'inserted'
            WHEN revised.mean_value IS NOT DISTINCT FROM stored.mean_value
              OR abs(revised.mean_value - stored.mean_value) <= 1e-9 THEN 'unchanged'
            ELSE 'updated' END AS change
FROM revised
LEFT JOIN ${hourly_report_device} AS stored USING (deviceid, hourly_interval, sensordescription)
