WITH cleaned AS ${clean_readings}
SELECT path, body FROM ${documents}
