SELECT * FROM ${joined_readings}
WHERE (devicetimestamp > (SELECT max(hour_start) FROM ${tree_keys})) IS TRUE
   OR (SELECT max(hour_start) FROM ${tree_keys}) IS NULL
