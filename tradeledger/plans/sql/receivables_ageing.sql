-- Debts by age once all credit settled the oldest ones first, by running sums over each customer's debts.
WITH e AS (SELECT customer_id, date, total_price - coalesce(paid, 0) AS due FROM sale WHERE is_active
  UNION ALL SELECT customer_id, date, -amount FROM (SELECT DISTINCT * FROM payment_customer)),
k AS (SELECT c.id, c.name, e.date, e.due, row_number() OVER () AS n FROM e JOIN client c ON c.id = e.customer_id
  WHERE due IS NOT NULL AND (date IS NULL OR date < TIMESTAMP '2025-01-01')),
credit AS (SELECT id, any_value(name) AS name, coalesce(-sum(due) FILTER (due < 0), 0) AS credit, sum(due) AS total FROM k GROUP BY id),
d AS (SELECT id, date, due, sum(due) OVER (PARTITION BY id ORDER BY date NULLS FIRST, n) AS upto FROM k WHERE due > 0),
o AS (SELECT d.id, d.date, greatest(0, least(d.due, d.upto - c.credit)) AS left_ FROM d JOIN credit c USING (id))
SELECT c.id AS customer_id, c.name,
  CAST(coalesce(sum(left_) FILTER (date >= TIMESTAMP '2024-12-02'), 0) AS DECIMAL(18,2)) AS days_0_30,
  CAST(coalesce(sum(left_) FILTER (date >= TIMESTAMP '2024-11-02' AND date < TIMESTAMP '2024-12-02'), 0) AS DECIMAL(18,2)) AS days_31_60,
  CAST(coalesce(sum(left_) FILTER (date >= TIMESTAMP '2024-10-03' AND date < TIMESTAMP '2024-11-02'), 0) AS DECIMAL(18,2)) AS days_61_90,
  CAST(coalesce(sum(left_) FILTER (date IS NULL OR date < TIMESTAMP '2024-10-03'), 0) AS DECIMAL(18,2)) AS over_90,
  CAST(coalesce(sum(left_), 0) - any_value(c.total) AS DECIMAL(18,2)) AS credit_left,
  CAST(any_value(c.total) AS DECIMAL(18,2)) AS outstanding
FROM credit c LEFT JOIN o ON o.id = c.id GROUP BY c.id, c.name
