-- Product 1's lines on active sales during 2024, by line date.
SELECT l.id, l.sale_id, l.date, l.customer_id, c.name AS customer, l.quantity, l.price_per_item,
       CAST(l.quantity * l.price_per_item AS DECIMAL(18,2)) AS total
FROM (SELECT DISTINCT * FROM order_customer) l LEFT JOIN client c ON c.id = l.customer_id
WHERE l.product_id = 1 AND l.sale_id IN (SELECT id FROM sale WHERE is_active)
  AND l.date >= TIMESTAMP '2024-01-01 00:00:00' AND l.date < TIMESTAMP '2025-01-01 00:00:00'
