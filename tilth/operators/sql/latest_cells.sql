-- Each device's last instant in `cleaned`.
SELECT deviceid, devicename, devicetimestamp, sensordescription, value
FROM cleaned
QUALIFY devicetimestamp = max(devicetimestamp) OVER (PARTITION BY deviceid)
