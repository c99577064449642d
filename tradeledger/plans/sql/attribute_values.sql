-- Values of attribute 'size' with product counts.
SELECT attributes['size'] AS value, CAST(COUNT(*) AS BIGINT) AS products
FROM product WHERE map_contains(attributes, 'size') GROUP BY 1
