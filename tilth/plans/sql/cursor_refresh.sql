WITH readings AS (
    SELECT * FROM ${first_readings}
    WHERE (devicetimestamp - INTERVAL 8 HOUR > (SELECT max(hour_start) FROM ${tree_keys})) IS NOT FALSE
),
cleaned AS ${cleaned_across_devices},
written AS ${documents}
SELECT path, body, true AS written FROM written
UNION ALL
SELECT path, body, false FROM stored_documents ANTI JOIN written USING (path)
