WITH joined AS ${joined_readings}
SELECT * FROM ${usable}
