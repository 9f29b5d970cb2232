WITH wide AS (
    SELECT devicename, deviceid, devicetimestamp, date_trunc('hour', devicetimestamp) AS hourly_interval,
           max(value) FILTER (WHERE sensordescription = 'Soil - Temperature') AS soil_temperature,
           max(value) FILTER (WHERE sensordescription = 'Soil - PH') AS soil_ph,
           max(value) FILTER (WHERE sensordescription = 'Soil - Moisture') AS soil_moisture,
           max(value) FILTER (WHERE sensordescription = 'Soil - EC') AS soil_ec,
           max(value) FILTER (WHERE sensordescription = 'Soil - Nitrogen') AS soil_nitrogen,
           max(value) FILTER (WHERE sensordescription = 'Soil - Potassium') AS soil_potassium,
           max(value) FILTER (WHERE sensordescription = 'Soil - Phosphorus') AS soil_phosphorus,
           count(*) AS all_sensors
    FROM ${first_readings}
    GROUP BY ALL
)
SELECT * EXCLUDE (all_sensors),
       all_sensors - list_count([soil_temperature, soil_ph, soil_moisture, soil_ec,
                                 soil_nitrogen, soil_potassium, soil_phosphorus]) AS other_sensors
FROM wide
