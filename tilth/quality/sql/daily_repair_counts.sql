WITH readings AS ${first_readings}
SELECT deviceid, devicetimestamp::DATE AS local_day, sensordescription, count(*) AS cells,
       count(*) FILTER (WHERE origin = 'measured') AS measured,
       count(*) FILTER (WHERE origin = 'next') AS from_next,
       count(*) FILTER (WHERE origin = 'previous') AS from_previous,
       count(*) FILTER (WHERE origin = 'zero') AS zeroed,
       count(*) FILTER (WHERE origin = 'empty') AS still_empty,
       count(*) FILTER (WHERE rejected) AS rejected
FROM ${cleaned_within_devices}
GROUP BY ALL
