-- Supplier statements for Q1 2024: purchase lines and payments.
WITH h AS (SELECT * FROM purchase
           WHERE date >= TIMESTAMP '2024-01-01 00:00:00' AND date < TIMESTAMP '2024-04-01 00:00:00')
SELECT h.supplier_id, 'purchase' AS type, h.id, l.id AS line_id, h.date, h.paid, h.total_price,
       l.quantity, l.price_per_item, CAST(l.quantity * l.price_per_item AS DECIMAL(18,2)) AS total,
       l.product_id, p.description
FROM order_supplier l JOIN h ON l.purchase_id = h.id JOIN product p ON p.id = l.product_id
UNION ALL
SELECT supplier_id, 'payment', id, CAST(NULL AS BIGINT), date, amount, CAST(0 AS DECIMAL(18,2)), 0,
       CAST(0 AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2)), CAST(NULL AS BIGINT), ''
FROM (SELECT DISTINCT * FROM payment_supplier)
WHERE date >= TIMESTAMP '2024-01-01 00:00:00' AND date < TIMESTAMP '2024-04-01 00:00:00'
