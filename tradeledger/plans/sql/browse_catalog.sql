-- Products of the 'filter' families with warehouse rows, brand 1, material = 'steel'.
WITH m AS (SELECT *, COALESCE(contains(strip_accents(lower(part_number)), 'filter'), false)
                  OR COALESCE(contains(strip_accents(lower(description)), 'filter'), false) AS matched
           FROM product),
c AS (SELECT * FROM m WHERE matched OR root_replacement_id IN
        (SELECT root_replacement_id FROM m WHERE matched AND root_replacement_id IS NOT NULL)),
w AS (SELECT product_id, SUM(quantity) AS q FROM product_warehouse GROUP BY product_id)
SELECT c.id, c.part_number, c.description, c.subcategory_id,
       CAST(c.store_qt + COALESCE(w.q, 0) AS BIGINT) AS total_quantity, c.preorder_level
FROM c JOIN w ON w.product_id = c.id
WHERE c.brand_id = 1 AND map_contains(c.attributes, 'material') AND c.attributes['material'] = 'steel'
