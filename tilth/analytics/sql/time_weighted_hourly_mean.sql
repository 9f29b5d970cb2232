WITH holds AS (
    SELECT *, least(devicetimestamp + INTERVAL 1 HOUR, lead(devicetimestamp) OVER (
        PARTITION BY deviceid, sensordescription ORDER BY devicetimestamp)) AS held_until
    FROM ${valid_readings}
), pieces AS (
    SELECT *, epoch_us(least(held_until, hourly_interval + INTERVAL 1 HOUR))
            - epoch_us(greatest(devicetimestamp, hourly_interval)) AS held
    FROM (
        SELECT *, unnest(range(date_trunc('hour', devicetimestamp), held_until, INTERVAL 1 HOUR))
                  AS hourly_interval
        FROM holds
    )
)
SELECT deviceid, sensordescription, hourly_interval, sum(held) / 1e6 AS covered_seconds,
       sum(value * held) / sum(held) AS weighted_mean
FROM pieces
GROUP BY ALL
