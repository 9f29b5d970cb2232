WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY deviceid ORDER BY devicetimestamp) AS instant
    FROM ${first_readings}
)
SELECT deviceid, sensordescription, lag(devicetimestamp) OVER series AS gap_start,
       devicetimestamp AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
       instant - lag(instant) OVER series - 1 AS device_instants
FROM numbered
WINDOW series AS (PARTITION BY deviceid, sensordescription ORDER BY devicetimestamp)
QUALIFY gap_seconds > 7200
