SELECT seq, deviceid, sensordescription, devicetimestamp, value AS raw_value,
       coalesce(last_value(if(valid, value, NULL) IGNORE NULLS) OVER (
           PARTITION BY deviceid, sensordescription ORDER BY seq), 0) AS value,
       NOT valid AS repaired
FROM ${accepted_feed}
