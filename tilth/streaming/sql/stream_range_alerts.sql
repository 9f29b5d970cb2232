WITH episodes AS (
    SELECT *, count(*) FILTER (WHERE valid) OVER series AS episode,
           lead(devicetimestamp) OVER series AS next_at
    FROM ${accepted_feed}
    WINDOW series AS (PARTITION BY deviceid, sensordescription ORDER BY seq)
)
SELECT deviceid, sensordescription, min(devicetimestamp) AS first_bad_at,
       list(devicetimestamp ORDER BY seq)[3] AS raised_at, list(value ORDER BY seq)[3] AS value,
       last(next_at ORDER BY seq) AS cleared_at
FROM episodes
WHERE NOT valid
GROUP BY deviceid, sensordescription, episode
HAVING count(*) >= 3
