-- Total owed over each whole ledger.
WITH cust AS (
  SELECT total_price, COALESCE(paid, 0) AS paid FROM sale WHERE is_active
  UNION ALL SELECT 0, amount FROM (SELECT DISTINCT * FROM payment_customer)),
supp AS (
  SELECT total_price, paid FROM purchase
  UNION ALL SELECT 0, amount FROM (SELECT DISTINCT * FROM payment_supplier))
SELECT 'customer' AS side, CAST(COALESCE(SUM(total_price - paid), 0) AS DECIMAL(18,2)) AS owed
FROM cust WHERE total_price IS NOT NULL AND paid IS NOT NULL
UNION ALL
SELECT 'supplier', CAST(COALESCE(SUM(total_price - paid), 0) AS DECIMAL(18,2))
FROM supp WHERE total_price IS NOT NULL AND paid IS NOT NULL
