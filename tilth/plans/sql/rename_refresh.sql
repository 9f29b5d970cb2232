SELECT path, earlier.body AS old_body, later.body AS body
FROM ${full_refresh_device} AS earlier
FULL JOIN (
    WITH devices AS (SELECT * FROM devices_next), range_rules AS (SELECT * FROM range_rules_next)
    SELECT * FROM ${incremental_refresh}
) AS later USING (path)
