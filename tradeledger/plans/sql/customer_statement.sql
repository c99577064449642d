-- Customer statements for Q1 2024: active sale lines and receipts.
WITH s AS (SELECT * FROM sale WHERE is_active
           AND date >= TIMESTAMP '2024-01-01 00:00:00' AND date < TIMESTAMP '2024-04-01 00:00:00'),
l AS (SELECT DISTINCT * FROM order_customer)
SELECT s.customer_id, 'sale' AS type, s.id, l.id AS line_id, s.date,
       CAST(COALESCE(s.paid, 0) AS DECIMAL(18,2)) AS paid, s.total_price, l.quantity, l.price_per_item,
       CAST(l.quantity * l.price_per_item AS DECIMAL(18,2)) AS total, l.product_id, l.description,
       s.official_id, s.unofficial_id, s.sale_type
FROM l JOIN s ON l.sale_id = s.id
WHERE l.product_id IN (SELECT id FROM product)
UNION ALL
SELECT customer_id, 'payment', id, CAST(NULL AS BIGINT), date, amount, CAST(0 AS DECIMAL(18,2)), 0,
       CAST(0 AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2)), CAST(NULL AS BIGINT), '',
       CAST(0 AS BIGINT), CAST(0 AS BIGINT), false
FROM (SELECT DISTINCT * FROM payment_customer)
WHERE date >= TIMESTAMP '2024-01-01 00:00:00' AND date < TIMESTAMP '2024-04-01 00:00:00'
