WITH cells AS (SELECT *, deviceid AS scope FROM ${cells})
SELECT * FROM ${cleaned}
