-- The rows of `fields`, each with its JSON member unless the value is null or not finite.
SELECT *, CASE WHEN isfinite(value) THEN to_json(sensordescription)::VARCHAR || ':'
               || replace(printf('%.1f', value), '-0.0', '0.0') END AS member
FROM fields
