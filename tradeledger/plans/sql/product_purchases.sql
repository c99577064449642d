-- Product 1's purchase lines during 2024, by line date.
SELECT l.id, l.purchase_id, l.date, l.supplier_id, c.name AS supplier, l.quantity, l.price_per_item,
       CAST(l.quantity * l.price_per_item AS DECIMAL(18,2)) AS total
FROM order_supplier l LEFT JOIN client c ON c.id = l.supplier_id
WHERE l.product_id = 1
  AND l.date >= TIMESTAMP '2024-01-01 00:00:00' AND l.date < TIMESTAMP '2025-01-01 00:00:00'
