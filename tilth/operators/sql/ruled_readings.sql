SELECT *, value BETWEEN lo AND hi AS valid
FROM ${first_readings} JOIN range_rules USING (sensordescription)
