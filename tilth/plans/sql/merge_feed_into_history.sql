SELECT deviceid, devicetimestamp, sensordescription, value, source AS origin FROM ${combined_readings}
