WITH neighbours AS (
    SELECT *, lead(devicetimestamp) OVER series AS next_at, lead(value) OVER series AS next_value
    FROM ${valid_readings}
    WINDOW series AS (PARTITION BY deviceid, sensordescription ORDER BY devicetimestamp)
), bridged AS (
    SELECT *, unnest(range(date_trunc('hour', devicetimestamp) + INTERVAL 1 HOUR, next_at, INTERVAL 1 HOUR))
              AS grid_time
    FROM neighbours
    WHERE next_at <= devicetimestamp + INTERVAL 6 HOUR
)
SELECT deviceid, sensordescription, devicetimestamp AS grid_time, value, true AS measured
FROM neighbours
WHERE devicetimestamp = date_trunc('hour', devicetimestamp)
UNION ALL
SELECT deviceid, sensordescription, grid_time,
       value + (next_value - value) * (epoch_us(grid_time) - epoch_us(devicetimestamp))
           / (epoch_us(next_at) - epoch_us(devicetimestamp)),
       false
FROM bridged
