-- Attribute keys offered for the 'filter' families with warehouse rows and brand 1.
WITH m AS (SELECT *, COALESCE(contains(strip_accents(lower(part_number)), 'filter'), false)
                  OR COALESCE(contains(strip_accents(lower(description)), 'filter'), false) AS matched
           FROM product),
c AS (SELECT * FROM m WHERE (matched OR root_replacement_id IN
        (SELECT root_replacement_id FROM m WHERE matched AND root_replacement_id IS NOT NULL))
        AND brand_id = 1 AND id IN (SELECT product_id FROM product_warehouse))
SELECT DISTINCT unnest(map_keys(attributes)) AS attr_key FROM c WHERE attributes IS NOT NULL
