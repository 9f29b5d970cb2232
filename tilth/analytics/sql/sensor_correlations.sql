WITH kept AS ${valid_readings}
SELECT deviceid, a.sensordescription AS sensor_a, b.sensordescription AS sensor_b, count(*) AS instants,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
FROM kept AS a JOIN kept AS b USING (deviceid, devicetimestamp)
WHERE a.sensordescription < b.sensordescription
GROUP BY ALL
HAVING count(*) >= 3
