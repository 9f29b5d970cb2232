WITH readings AS (SELECT * FROM ${first_readings} WHERE deviceid IN (7, 8, 9, 10)),
cleaned AS ${cleaned_across_devices}
SELECT path, body FROM ${documents}
