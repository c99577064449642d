-- Per product: store stock, warehouse stock and total.
WITH w AS (SELECT product_id, SUM(quantity) AS q FROM product_warehouse GROUP BY product_id)
SELECT p.id, p.store_qt, CAST(COALESCE(w.q, 0) AS BIGINT) AS warehouse_qt,
       CAST(p.store_qt + COALESCE(w.q, 0) AS BIGINT) AS total_quantity
FROM product p LEFT JOIN w ON w.product_id = p.id
