SELECT deviceid, devicetimestamp, sensordescription, value, median(value) OVER around AS local_median
FROM ${ruled_readings}
WHERE valid
WINDOW around AS (
    PARTITION BY deviceid, sensordescription ORDER BY devicetimestamp
    ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY count(*) OVER around = 11 AND abs(value - local_median) > (hi - lo) / 20
