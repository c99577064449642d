-- Per customer: totals paid and invoiced strictly before 2024-07-01.
WITH e AS (
  SELECT customer_id AS party_id, date, total_price, paid FROM sale WHERE is_active
  UNION ALL
  SELECT customer_id, date, 0, amount FROM (SELECT DISTINCT * FROM payment_customer)),
t AS (SELECT party_id, SUM(paid) AS p, SUM(total_price) AS tp FROM e
      WHERE date < TIMESTAMP '2024-07-01 00:00:00' GROUP BY party_id)
SELECT c.id, CAST(COALESCE(t.p, 0) AS DECIMAL(18,2)) AS total_paid,
       CAST(COALESCE(t.tp, 0) AS DECIMAL(18,2)) AS total_price
FROM client c LEFT JOIN t ON t.party_id = c.id WHERE c.role = 'customer'
