SELECT min(seq) AS first_seq, devicename, deviceid, sensordescription,
       CASE WHEN NOT isnan(value) THEN value END AS value, devicetimestamp, count(*) AS copies
FROM ${joined_readings}
GROUP BY ALL
