WITH trimmed AS (
    SELECT * EXCLUDE (value, devicetimestamp),
           trim(value, ' ') AS value_text, trim(devicetimestamp, ' ') AS time_text
    FROM raw_export LEFT JOIN range_rules USING (sensordescription)
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(value_text, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
                 AND isfinite(try_cast(value_text AS DOUBLE))
                THEN try_cast(value_text AS DOUBLE) END AS value,
           CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:[0-5]\d(\.\d{1,6})?')
                 AND time_text[1:4] > '0000' AND time_text[12:13] < '24'
                THEN try_cast(time_text AS TIMESTAMP) + INTERVAL 8 HOUR END AS devicetimestamp
    FROM trimmed
)
SELECT lineid,
       CASE WHEN deviceid IS NULL OR devicename IS NULL OR sensordescription IS NULL THEN 'missing_key'
            WHEN devicetimestamp IS NULL THEN 'bad_timestamp'
            WHEN value_text IS NULL OR lower(value_text) IN ('', 'nan') THEN 'missing_value'
            WHEN value IS NULL THEN 'bad_value'
            WHEN value NOT BETWEEN lo AND hi THEN 'out_of_range'
            ELSE 'ok' END AS status,
       value, devicetimestamp
FROM parsed
