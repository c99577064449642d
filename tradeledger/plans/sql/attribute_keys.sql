-- Attribute names across the catalogue with product counts.
SELECT attr_key, CAST(COUNT(*) AS BIGINT) AS products
FROM (SELECT unnest(map_keys(attributes)) AS attr_key FROM product WHERE attributes IS NOT NULL)
GROUP BY attr_key
