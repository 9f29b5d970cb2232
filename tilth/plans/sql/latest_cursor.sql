SELECT max(hour_start) AS latest_start, max(hour_start) - INTERVAL 8 HOUR AS source_time,
       count(hour_start) AS good_keys, count(*) - count(hour_start) AS bad_keys
FROM ${tree_keys}
