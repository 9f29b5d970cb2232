SELECT nodename, hour_key, hour_start, field.key AS sensordescription,
       try_cast(field.value::VARCHAR AS DOUBLE) AS value
FROM (SELECT * FROM ${tree_keys} WHERE hour_start IS NOT NULL AND starts_with(payload, '{')) AS hours,
     LATERAL json_each(hours.payload) AS field
QUALIFY field.id = max(field.id) OVER (PARTITION BY nodename, hour_key, field.key)
    AND field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
