-- Per product: bought, sold on active sales, returned by cancelled sales, transferred.
WITH b AS (SELECT product_id, SUM(quantity) AS q FROM order_supplier GROUP BY product_id),
l AS (SELECT DISTINCT * FROM order_customer),
s AS (SELECT l.product_id,
             SUM(CASE WHEN s.is_active THEN l.quantity END) AS sold,
             SUM(CASE WHEN NOT s.is_active THEN l.quantity END) AS cancelled
      FROM l JOIN sale s ON s.id = l.sale_id GROUP BY l.product_id),
t AS (SELECT product_id, SUM(quantity) AS q FROM (SELECT DISTINCT * FROM reallocation) GROUP BY product_id)
SELECT p.id, CAST(COALESCE(b.q, 0) AS BIGINT) AS purchased, CAST(COALESCE(s.sold, 0) AS BIGINT) AS sold,
       CAST(COALESCE(s.cancelled, 0) AS BIGINT) AS cancelled, CAST(COALESCE(t.q, 0) AS BIGINT) AS transferred
FROM product p LEFT JOIN b ON b.product_id = p.id LEFT JOIN s ON s.product_id = p.id
LEFT JOIN t ON t.product_id = p.id
