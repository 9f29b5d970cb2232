WITH latest AS (
    SELECT deviceid, sensordescription, from_feed,
           max(devicetimestamp) AS devicetimestamp, arg_max(value, devicetimestamp) AS value
    FROM (
        SELECT *, false AS from_feed FROM ${first_readings}
        UNION ALL BY NAME
        SELECT *, true AS from_feed FROM ${first_feed_readings}
    ) LEFT JOIN range_rules USING (sensordescription)
    WHERE isfinite(value) AND (lo IS NULL OR value BETWEEN lo AND hi)
    GROUP BY ALL
)
SELECT deviceid, sensordescription, devicetimestamp, value,
       CASE WHEN NOT from_feed THEN 'unchanged' WHEN count(*) OVER series = 1 THEN 'inserted'
            ELSE 'updated' END AS change
FROM latest
WINDOW series AS (PARTITION BY deviceid, sensordescription)
QUALIFY row_number() OVER (series ORDER BY devicetimestamp DESC, from_feed) = 1
