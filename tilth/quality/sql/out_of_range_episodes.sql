WITH episodes AS (
    SELECT *, count(*) FILTER (WHERE valid) OVER series AS episode,
           lead(devicetimestamp) OVER series AS next_at
    FROM ${ruled_readings}
    WINDOW series AS (PARTITION BY deviceid, sensordescription ORDER BY devicetimestamp)
)
SELECT deviceid, sensordescription, min(devicetimestamp) AS episode_start,
       max(devicetimestamp) AS episode_end, count(*) AS readings,
       count(*) FILTER (WHERE value < lo) AS too_low,
       last(next_at ORDER BY devicetimestamp) AS recovered_at
FROM episodes
WHERE NOT valid
GROUP BY deviceid, sensordescription, episode
