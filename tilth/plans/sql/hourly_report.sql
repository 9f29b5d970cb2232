WITH cleaned AS ${clean_readings}
SELECT * FROM ${hourly_means}
