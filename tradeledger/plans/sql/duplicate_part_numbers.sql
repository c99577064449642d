-- Normalised part numbers held by two or more products.
WITH n AS (SELECT id, upper(regexp_replace(part_number, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS k FROM product)
SELECT k AS part_number_norm, CAST(COUNT(*) AS BIGINT) AS products, list_sort(list(id)) AS product_ids
FROM n WHERE k IS NOT NULL AND k <> '' GROUP BY k HAVING COUNT(*) >= 2
