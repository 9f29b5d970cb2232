SELECT deviceid, devicetimestamp, sensordescription, count(*) AS readings,
       count(DISTINCT value) AS distinct_values, arg_min(value, seq) AS winning_value,
       min(value) AS min_value, max(value) AS max_value
FROM ${usable_readings}
GROUP BY ALL
HAVING min(value) < max(value)
