WITH readings AS ${first_readings}
SELECT * EXCLUDE (rejected) FROM ${cleaned_across_devices}
