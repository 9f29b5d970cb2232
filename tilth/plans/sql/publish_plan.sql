WITH claims AS (
    SELECT DISTINCT deviceid, 'Tanks/' || devicename || unnest([
        '/LiveData',
        strftime(devicetimestamp, '/HourlyData/%Y-%m-%dT%H:00:00 - ')
            || strftime(devicetimestamp + INTERVAL 1 HOUR, '%H:00:00')]) AS path
    FROM ${first_readings}
)
SELECT path,
       CASE WHEN count(deviceid) = 0 THEN 'delete' WHEN count(body) = 0 THEN 'add'
            ELSE 'replace' END AS change,
       max(deviceid) AS deviceid, count(deviceid) AS claims
FROM claims
FULL JOIN (SELECT * FROM stored_documents WHERE starts_with(path, 'Tanks/')) USING (path)
GROUP BY path
