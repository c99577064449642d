-- Every product with predecessor and stored-root part numbers and total stock.
WITH w AS (SELECT product_id, SUM(quantity) AS q FROM product_warehouse GROUP BY product_id)
SELECT p.id, p.part_number, p.description, p.store_qt, p.preorder_level, p.subcategory_id,
       p.brand_id, p.replaces_id, r.part_number AS replaces_part_number, p.root_replacement_id,
       rt.part_number AS root_part_number, CAST(p.store_qt + COALESCE(w.q, 0) AS BIGINT) AS total_quantity
FROM product p LEFT JOIN product r ON r.id = p.replaces_id
LEFT JOIN product rt ON rt.id = p.root_replacement_id
LEFT JOIN w ON w.product_id = p.id
