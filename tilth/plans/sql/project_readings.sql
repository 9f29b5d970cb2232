SELECT * FROM ${joined_readings}
