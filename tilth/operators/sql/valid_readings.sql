SELECT * FROM ${first_readings} LEFT JOIN range_rules USING (sensordescription)
WHERE isfinite(value) AND (lo IS NULL OR value BETWEEN lo AND hi)
