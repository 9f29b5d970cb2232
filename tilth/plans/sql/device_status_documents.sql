WITH readings AS (
    SELECT *, isfinite(value) AND (lo IS NULL OR value BETWEEN lo AND hi) AS valid,
           '"' || replace(strftime(devicetimestamp, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '"' AS time
    FROM ${first_readings} LEFT JOIN range_rules USING (sensordescription)
), series AS (
    SELECT deviceid, devicename, sensordescription, max(devicetimestamp) AS last_at,
           arg_max(time, devicetimestamp) AS last_time,
           to_json(sensordescription)::VARCHAR || ':{"last_valid":' || coalesce(arg_max(
               '{"time":' || time || ',"value":' || replace(printf('%.1f', value), '-0.0', '0.0') || '}',
               devicetimestamp) FILTER (WHERE valid), 'null')
           || ',"readings":' || count(*) || ',"rejected":' || count(*) FILTER (WHERE NOT valid) || '}' AS member
    FROM readings
    GROUP BY deviceid, devicename, sensordescription
), reporting AS (
    SELECT deviceid, devicename, arg_max(last_time, last_at) AS last_seen, list(sensordescription) AS reported,
           string_agg(member, ',' ORDER BY sensordescription) AS members
    FROM series
    GROUP BY ALL
)
SELECT deviceid,
       '{"device":{"id":' || deviceid || ',"name":' || to_json(devicename)::VARCHAR || '},"last_seen":' || last_seen
       || ',"sensors":{' || members || '},"silent":[' || coalesce((
           SELECT string_agg(to_json(sensordescription)::VARCHAR, ',' ORDER BY sensordescription)
           FROM range_rules WHERE NOT list_contains(reported, sensordescription)), '') || ']}' AS body
FROM reporting
