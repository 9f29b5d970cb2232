SELECT seq, deviceid, devicename, sensordescription, CASE WHEN NOT isnan(value) THEN value END AS value,
       devicetimestamp + INTERVAL 8 HOUR AS devicetimestamp, receivedat
FROM ${joined_feed}
