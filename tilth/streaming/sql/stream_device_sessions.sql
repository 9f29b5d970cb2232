WITH timed AS (
    SELECT DISTINCT seq, deviceid, devicetimestamp + INTERVAL 8 HOUR AS sent_at
    FROM reading_feed
    WHERE deviceid IS NOT NULL AND devicetimestamp IS NOT NULL
), opened AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY deviceid ORDER BY sent_at) + INTERVAL 45 MINUTE
              AS opens
    FROM timed
), numbered AS (
    SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY deviceid ORDER BY sent_at) AS session
    FROM opened
)
SELECT deviceid, min(sent_at) AS session_start, max(sent_at) AS session_end, count(*) AS readings
FROM numbered
GROUP BY deviceid, session
