SELECT * EXCLUDE (receivedat) FROM ${usable_feed}
QUALIFY seq = min(seq) OVER (PARTITION BY deviceid, devicetimestamp, sensordescription)
