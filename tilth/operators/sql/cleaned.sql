-- Both cleaning steps, one after the other, over `cells`; fills stay within one value of `scope`.
WITH back_filled AS (
    SELECT *, last_value(own IGNORE NULLS) OVER (
        PARTITION BY scope, sensordescription
        ORDER BY devicename DESC, deviceid DESC, devicetimestamp DESC) AS filled
    FROM cells
), checked AS (
    SELECT *, filled IS NOT NULL AND (lo IS NULL OR filled BETWEEN lo AND hi) AS keeps
    FROM back_filled LEFT JOIN range_rules USING (sensordescription)
), repaired AS (
    SELECT *, last_value(CASE WHEN keeps THEN filled END IGNORE NULLS) OVER (
        PARTITION BY scope, sensordescription
        ORDER BY devicename, deviceid, devicetimestamp) AS last_valid
    FROM checked
)
SELECT deviceid, devicename, devicetimestamp, sensordescription,
       CASE WHEN lo IS NULL THEN filled ELSE coalesce(last_valid, 0) END AS value,
       CASE WHEN keeps AND own IS NOT NULL THEN 'measured'
            WHEN keeps THEN 'next'
            WHEN lo IS NULL THEN 'empty'
            WHEN last_valid IS NULL THEN 'zero'
            ELSE 'previous' END AS origin,
       own IS NOT NULL AND NOT keeps AS rejected
FROM repaired
