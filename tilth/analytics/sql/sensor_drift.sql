WITH timed AS (
    SELECT *, (epoch_us(devicetimestamp)
        - max(epoch_us(devicetimestamp)) OVER (PARTITION BY deviceid, sensordescription)) / 86400e6 AS age
    FROM ${valid_readings}
)
SELECT deviceid, sensordescription, count(*) AS readings,
       regr_slope(value, age) AS slope_per_day, regr_intercept(value, age) AS fitted_last
FROM timed
GROUP BY ALL
HAVING count(*) >= 3
