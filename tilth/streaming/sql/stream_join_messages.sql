SELECT seq, dataid, deviceid, sensorid, CASE WHEN NOT isnan(value) THEN value END AS value,
       devicetimestamp
FROM sensordata JOIN devicedata USING (dataid)
