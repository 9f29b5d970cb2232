WITH readings AS ${combined_readings},
cleaned AS ${cleaned_within_devices}
SELECT path, body FROM ${documents}
