WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY deviceid, sensordescription ORDER BY devicetimestamp)
            - row_number() OVER (PARTITION BY deviceid, sensordescription, value ORDER BY devicetimestamp)
              AS run
    FROM ${first_readings}
)
SELECT deviceid, sensordescription, min(devicetimestamp) AS run_start,
       max(devicetimestamp) AS run_end, count(*) AS readings, value
FROM runs
GROUP BY deviceid, sensordescription, value, run
HAVING count(*) >= 12
