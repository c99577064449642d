-- Per customer: due before Q1 2024, Q1 invoiced and paid, due after Q1.
WITH e AS (
  SELECT customer_id AS pid, date, total_price, paid FROM sale WHERE is_active
  UNION ALL SELECT customer_id, date, 0, amount FROM (SELECT DISTINCT * FROM payment_customer)),
t AS (SELECT pid,
        COALESCE(SUM(CASE WHEN date < TIMESTAMP '2024-01-01 00:00:00' THEN total_price END), 0)
        - COALESCE(SUM(CASE WHEN date < TIMESTAMP '2024-01-01 00:00:00' THEN paid END), 0) AS opening,
        COALESCE(SUM(CASE WHEN date >= TIMESTAMP '2024-01-01 00:00:00' AND date < TIMESTAMP '2024-04-01 00:00:00' THEN total_price END), 0) AS inv,
        COALESCE(SUM(CASE WHEN date >= TIMESTAMP '2024-01-01 00:00:00' AND date < TIMESTAMP '2024-04-01 00:00:00' THEN paid END), 0) AS pd,
        COALESCE(SUM(CASE WHEN date < TIMESTAMP '2024-04-01 00:00:00' THEN total_price END), 0)
        - COALESCE(SUM(CASE WHEN date < TIMESTAMP '2024-04-01 00:00:00' THEN paid END), 0) AS closing
      FROM e GROUP BY pid)
SELECT c.id, CAST(COALESCE(opening, 0) AS DECIMAL(18,2)) AS opening_due,
       CAST(COALESCE(inv, 0) AS DECIMAL(18,2)) AS period_invoiced,
       CAST(COALESCE(pd, 0) AS DECIMAL(18,2)) AS period_paid,
       CAST(COALESCE(closing, 0) AS DECIMAL(18,2)) AS closing_due
FROM client c LEFT JOIN t ON t.pid = c.id WHERE c.role = 'customer'
