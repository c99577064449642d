-- Customer receipts and supplier payments of Q1 2024 with the party's name.
WITH p AS (
  SELECT 'customer' AS side, id, date, customer_id AS party_id, amount FROM (SELECT DISTINCT * FROM payment_customer)
  UNION ALL
  SELECT 'supplier', id, date, supplier_id, amount FROM (SELECT DISTINCT * FROM payment_supplier))
SELECT p.side, p.id, p.date, p.party_id, c.name AS party, p.amount
FROM p LEFT JOIN client c ON c.id = p.party_id
WHERE p.date >= TIMESTAMP '2024-01-01 00:00:00' AND p.date < TIMESTAMP '2024-04-01 00:00:00'
