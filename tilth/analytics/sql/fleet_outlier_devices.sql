WITH means AS (
    SELECT sensordescription, devicetimestamp::DATE AS local_day, deviceid, avg(value) AS daily_mean
    FROM ${valid_readings}
    GROUP BY ALL
), medians AS (
    SELECT sensordescription, local_day, median(daily_mean) AS fleet_median
    FROM means GROUP BY ALL HAVING count(*) >= 3
)
SELECT sensordescription, local_day,
       row_number() OVER (PARTITION BY sensordescription, local_day
                          ORDER BY round(abs(daily_mean - fleet_median), 9) DESC, deviceid)::INTEGER AS place,
       deviceid, daily_mean, fleet_median
FROM means JOIN medians USING (sensordescription, local_day)
QUALIFY place <= 5
