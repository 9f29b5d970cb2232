WITH marked AS (
    SELECT deviceid, max(epoch_us(devicetimestamp)) OVER (
        PARTITION BY deviceid ORDER BY dataid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - epoch_us(devicetimestamp) AS behind
    FROM devicedata
    WHERE deviceid IS NOT NULL AND devicetimestamp IS NOT NULL
)
SELECT deviceid, count(*) AS messages, count(*) FILTER (WHERE behind > 0) AS late,
       count(*) FILTER (WHERE behind = 0) AS tied,
       count(*) FILTER (WHERE behind > 3600000000) AS late_over_hour,
       greatest(max(behind), 0) / 1e6 AS max_lag_seconds
FROM marked
GROUP BY deviceid
