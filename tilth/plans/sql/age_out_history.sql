WITH readings AS (
    SELECT *, CASE WHEN isfinite(value) AND (lo IS NULL OR value BETWEEN lo AND hi) THEN value END AS valid,
           CASE WHEN devicetimestamp >= TIMESTAMP '2024-03-08' THEN 'raw'
                WHEN devicetimestamp >= TIMESTAMP '2024-03-04' THEN 'hour'
                ELSE 'day' END AS tier
    FROM ${first_readings} LEFT JOIN range_rules USING (sensordescription)
)
SELECT tier, deviceid, sensordescription,
       CASE tier WHEN 'raw' THEN devicetimestamp
                 WHEN 'hour' THEN date_trunc('hour', devicetimestamp)
                 ELSE date_trunc('day', devicetimestamp) END AS period_start,
       any_value(value) FILTER (WHERE tier = 'raw') AS raw_value,
       count(*) AS readings, count(valid) AS valid_readings,
       avg(valid) AS mean_value, min(valid) AS min_value, max(valid) AS max_value
FROM readings
GROUP BY ALL
