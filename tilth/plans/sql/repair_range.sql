WITH readings AS ${first_readings},
checked AS (
    SELECT *, own IS NOT NULL AND (lo IS NULL OR own BETWEEN lo AND hi) AS keeps,
           last_value(CASE WHEN own BETWEEN lo AND hi THEN own END IGNORE NULLS) OVER (
               PARTITION BY sensordescription ORDER BY devicename, deviceid, devicetimestamp) AS last_valid
    FROM ${cells} LEFT JOIN range_rules USING (sensordescription)
)
SELECT deviceid, devicetimestamp, sensordescription,
       CASE WHEN lo IS NULL THEN own ELSE coalesce(last_valid, 0) END AS value,
       CASE WHEN keeps THEN 'measured' WHEN lo IS NULL THEN 'empty'
            WHEN last_valid IS NULL THEN 'zero' ELSE 'previous' END AS origin
FROM checked
