-- Invoiced value and count of Q1 2024 for active sales and purchases.
SELECT 'sale' AS side, CAST(SUM(total_price) AS DECIMAL(18,2)) AS value, CAST(COUNT(*) AS BIGINT) AS invoices
FROM sale WHERE is_active AND date >= TIMESTAMP '2024-01-01 00:00:00' AND date < TIMESTAMP '2024-04-01 00:00:00'
UNION ALL
SELECT 'purchase', CAST(SUM(total_price) AS DECIMAL(18,2)), CAST(COUNT(*) AS BIGINT)
FROM purchase WHERE date >= TIMESTAMP '2024-01-01 00:00:00' AND date < TIMESTAMP '2024-04-01 00:00:00'
