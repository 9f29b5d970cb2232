WITH cells AS (SELECT *, 0 AS scope FROM ${cells})
SELECT * FROM ${cleaned}
