-- Customers with ledger activity: outstanding, latest date, type of each entry on it.
WITH pay AS (SELECT DISTINCT * FROM payment_customer),
e AS (
  SELECT customer_id AS party_id, date, total_price, COALESCE(paid, 0) AS paid, 'sale' AS type
  FROM sale WHERE is_active
  UNION ALL
  SELECT customer_id, date, 0, amount, 'payment' FROM pay),
t AS (
  SELECT party_id,
         CAST(ROUND(COALESCE(SUM(CASE WHEN total_price IS NOT NULL AND paid IS NOT NULL
                                      THEN total_price - paid END), 0), 2) AS DECIMAL(18,2)) AS outstanding,
         MAX(date) AS latest_date
  FROM e GROUP BY party_id)
SELECT c.id, c.name, t.outstanding, t.latest_date, e.type
FROM e JOIN t ON e.party_id = t.party_id AND e.date = t.latest_date
JOIN client c ON c.id = e.party_id
