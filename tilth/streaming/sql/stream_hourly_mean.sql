SELECT deviceid, sensordescription, date_trunc('hour', devicetimestamp) AS hourly_interval,
       count(*) AS readings, avg(value) AS mean_value
FROM ${on_schedule_feed} LEFT JOIN range_rules USING (sensordescription)
WHERE isfinite(value) AND (lo IS NULL OR value BETWEEN lo AND hi)
GROUP BY ALL
