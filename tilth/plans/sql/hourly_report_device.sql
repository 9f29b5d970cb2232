WITH cleaned AS ${clean_readings_device}
SELECT * FROM ${hourly_means}
