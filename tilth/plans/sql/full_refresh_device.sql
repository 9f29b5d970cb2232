WITH cleaned AS ${clean_readings_device}
SELECT path, body FROM ${documents}
