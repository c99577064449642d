-- Products with positive quantity in warehouse 2, with bin and total stock.
WITH w AS (SELECT product_id, SUM(quantity) AS q FROM product_warehouse GROUP BY product_id)
SELECT p.id, p.part_number, p.description, pw.quantity AS warehouse_quantity, pw.location,
       CAST(p.store_qt + COALESCE(w.q, 0) AS BIGINT) AS total_quantity
FROM product_warehouse pw JOIN product p ON p.id = pw.product_id
LEFT JOIN w ON w.product_id = p.id
WHERE pw.warehouse_id = 2 AND pw.quantity > 0
