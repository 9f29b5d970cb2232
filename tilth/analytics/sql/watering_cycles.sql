WITH means AS (SELECT * FROM ${valid_hourly_means} WHERE sensordescription = 'Soil - Moisture'),
rising AS (
    SELECT later.deviceid, later.hourly_interval AS watered_at, earlier.mean_value AS moisture_before
    FROM means AS later
    JOIN means AS earlier ON earlier.deviceid = later.deviceid
     AND earlier.hourly_interval = later.hourly_interval - INTERVAL 1 HOUR
    WHERE round(later.mean_value - earlier.mean_value, 9) > 10
), waterings AS (
    SELECT *, lead(watered_at) OVER (PARTITION BY deviceid ORDER BY watered_at) AS next_watered_at
    FROM rising
    ANTI JOIN (SELECT deviceid, watered_at + INTERVAL 1 HOUR AS watered_at FROM rising)
        USING (deviceid, watered_at)
)
SELECT deviceid, watered_at, next_watered_at, moisture_before,
       max(mean_value) AS peak_moisture, min(mean_value) AS lowest_moisture
FROM waterings JOIN means USING (deviceid)
WHERE hourly_interval >= watered_at AND hourly_interval < coalesce(next_watered_at, 'infinity')
GROUP BY ALL
