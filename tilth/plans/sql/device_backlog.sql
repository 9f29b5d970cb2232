WITH nodes AS (
    SELECT nodename AS devicename, max(hour_start) AS latest_start FROM ${tree_keys} GROUP BY ALL
), messages AS (
    SELECT deviceid, latest_start, devicetimestamp,
           devicetimestamp + INTERVAL 8 HOUR >= coalesce(latest_start, '-infinity') AS waits
    FROM devices LEFT JOIN nodes USING (devicename) LEFT JOIN devicedata USING (deviceid)
)
SELECT deviceid, latest_start, count(*) FILTER (WHERE waits) AS pending,
       count(*) FILTER (WHERE waits AND devicetimestamp <= (SELECT max(latest_start) FROM nodes)) AS skipped
FROM messages
GROUP BY deviceid, latest_start
