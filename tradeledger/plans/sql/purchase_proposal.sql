-- Parts at or below their reorder point, recent demand, and the last purchase.
WITH s AS (SELECT p.id, p.part_number, p.preorder_level, CAST(p.store_qt + (SELECT sum(quantity) FROM product_warehouse
    WHERE product_id = p.id) AS BIGINT) AS stock FROM product p),
d AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS sold FROM (SELECT DISTINCT * FROM order_customer) o JOIN sale s ON s.id = o.sale_id
  WHERE s.is_active AND s.date >= TIMESTAMP '2024-10-01' AND s.date < TIMESTAMP '2025-01-01' GROUP BY product_id),
b AS (SELECT product_id, supplier_id, price_per_item, row_number() OVER (PARTITION BY product_id
  ORDER BY date DESC NULLS LAST, id DESC) AS r FROM order_supplier)
SELECT s.id AS product_id, part_number, stock, coalesce(sold, 0) AS sold,
  greatest(preorder_level + coalesce(sold, 0) - stock, 0) AS quantity, b.supplier_id, b.price_per_item AS last_price
FROM s LEFT JOIN d ON d.product_id = s.id LEFT JOIN b ON b.product_id = s.id AND b.r = 1 WHERE stock <= preorder_level
