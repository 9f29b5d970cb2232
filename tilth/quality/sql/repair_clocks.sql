WITH numbered AS (
    SELECT *, least(25, row_number() OVER (ORDER BY dataid) - 1, row_number() OVER (ORDER BY dataid DESC) - 1) AS side
    FROM devicedata WHERE devicetimestamp IS NOT NULL
), compared AS (
    SELECT dataid, quantile_disc(devicetimestamp, 0.5) OVER (
        ORDER BY dataid ROWS BETWEEN side PRECEDING AND side FOLLOWING) AS fleet_time
    FROM numbered
)
SELECT dataid, deviceid, devicetimestamp, fleet_time,
       CASE WHEN devicetimestamp IS NULL THEN 'missing'
            WHEN devicetimestamp < fleet_time - INTERVAL 365 DAY THEN 'reset'
            WHEN devicetimestamp > fleet_time + INTERVAL 6 HOUR THEN 'ahead'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN devicetimestamp ELSE fleet_time END AS corrected_time
FROM devicedata LEFT JOIN compared USING (dataid)
