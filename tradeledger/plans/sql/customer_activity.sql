-- Active sales and receipts of Q1 2024, one row per document.
SELECT customer_id, 'sale' AS type, id, date, CAST(COALESCE(paid, 0) AS DECIMAL(18,2)) AS paid,
       total_price, official_id, unofficial_id, sale_type
FROM sale WHERE is_active
  AND date >= TIMESTAMP '2024-01-01 00:00:00' AND date < TIMESTAMP '2024-04-01 00:00:00'
UNION ALL
SELECT customer_id, 'payment', id, date, amount, CAST(NULL AS DECIMAL(18,2)),
       CAST(0 AS BIGINT), CAST(0 AS BIGINT), false
FROM (SELECT DISTINCT * FROM payment_customer)
WHERE date >= TIMESTAMP '2024-01-01 00:00:00' AND date < TIMESTAMP '2024-04-01 00:00:00'
