-- The rows of `joined` that lack nothing, on the report clock.
SELECT * REPLACE (devicetimestamp + INTERVAL 8 HOUR AS devicetimestamp)
FROM joined
WHERE devicename IS NOT NULL AND sensordescription IS NOT NULL
  AND devicetimestamp IS NOT NULL AND NOT isnan(value)
