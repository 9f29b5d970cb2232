WITH screened AS (
    SELECT seq, reading.sensorid, message.deviceid, devicetimestamp, sensordescription,
           CASE WHEN sensor.sensorid IS NULL THEN 'no_sensor'
                WHEN message.dataid IS NULL THEN 'no_message'
                WHEN device.deviceid IS NULL THEN 'no_device'
                WHEN devicename IS NULL OR sensordescription IS NULL OR devicetimestamp IS NULL
                    THEN 'null_key'
                WHEN value IS NULL OR isnan(value) THEN 'no_value' END AS flaw
    FROM sensordata AS reading
    LEFT JOIN sensors AS sensor ON sensor.sensorid = reading.sensorid
    LEFT JOIN devicedata AS message ON message.dataid = reading.dataid
    LEFT JOIN devices AS device ON device.deviceid = message.deviceid
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY flaw, deviceid, devicetimestamp, sensordescription ORDER BY seq) AS turn
    FROM screened
)
SELECT sensorid, coalesce(flaw, if(turn = 1, 'used', 'repeat')) AS reason,
       count(*) AS readings, min(seq) AS first_seq
FROM ranked
GROUP BY ALL
