WITH cleaned AS ${clean_readings}
SELECT devicename, count(hour_label) AS hours,
       '{"HourlyData":{' || string_agg('"' || hour_label || '":' || body, ',' ORDER BY hour_label)
           || '},"LiveData":' || max(body) FILTER (WHERE hour_label IS NULL) || '}' AS body
FROM ${documents}
GROUP BY devicename
