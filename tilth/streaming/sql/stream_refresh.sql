WITH readings AS ${first_feed_readings},
cleaned AS ${cleaned_within_devices}
SELECT path, body FROM ${documents}
