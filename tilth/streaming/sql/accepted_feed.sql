SELECT *, lo IS NULL OR value BETWEEN lo AND hi AS valid
FROM ${usable_feed} LEFT JOIN range_rules USING (sensordescription)
QUALIFY (devicetimestamp > max(devicetimestamp) OVER (
    PARTITION BY deviceid, sensordescription ORDER BY seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT FALSE
