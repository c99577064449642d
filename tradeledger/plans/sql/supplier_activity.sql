-- Purchases and supplier payments of Q1 2024, one row per document.
SELECT supplier_id, 'purchase' AS type, id, date, paid, total_price
FROM purchase WHERE date >= TIMESTAMP '2024-01-01 00:00:00' AND date < TIMESTAMP '2024-04-01 00:00:00'
UNION ALL
SELECT supplier_id, 'payment', id, date, amount, CAST(NULL AS DECIMAL(18,2))
FROM (SELECT DISTINCT * FROM payment_supplier)
WHERE date >= TIMESTAMP '2024-01-01 00:00:00' AND date < TIMESTAMP '2024-04-01 00:00:00'
