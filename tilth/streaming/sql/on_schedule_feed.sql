SELECT * FROM ${usable_feed}
WHERE devicetimestamp - INTERVAL 8 HOUR
      BETWEEN receivedat - INTERVAL 2 HOUR AND receivedat + INTERVAL 2 HOUR
QUALIFY seq = min(seq) OVER (PARTITION BY deviceid, devicetimestamp, sensordescription)
