WITH fields AS (
    SELECT *, replace(strftime(devicetimestamp, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS iso_time
    FROM ${first_readings}
)
SELECT deviceid, iso_time,
       '{"readings":{' || coalesce(string_agg(member, ',' ORDER BY sensordescription), '')
           || '},"time":"' || iso_time || '"}' AS body
FROM ${json_members}
GROUP BY deviceid, iso_time
