-- Products with warehouse rows whose total stock is at or below the reorder point.
WITH w AS (SELECT product_id, SUM(quantity) AS q FROM product_warehouse GROUP BY product_id)
SELECT p.id, p.part_number, p.description, p.store_qt, p.preorder_level,
       CAST(p.store_qt + w.q AS BIGINT) AS total_quantity
FROM product p JOIN w ON w.product_id = p.id
WHERE p.store_qt + w.q <= p.preorder_level
