-- Products 1, 5, 20 and 999999999999999, reporting those that do not exist.
SELECT r.id, p.id IS NOT NULL AS found, p.part_number, p.description
FROM (VALUES (CAST(1 AS BIGINT)), (5), (20), (999999999999999)) r(id)
LEFT JOIN product p ON p.id = r.id
