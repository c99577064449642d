-- Every supplier with contact fields, total paid and amount owed to them.
WITH pay AS (SELECT DISTINCT * FROM payment_supplier),
e AS (
  SELECT supplier_id AS party_id, total_price, paid FROM purchase
  UNION ALL
  SELECT supplier_id, 0, amount FROM pay),
t AS (SELECT party_id, SUM(paid) AS p, SUM(total_price) AS tp FROM e GROUP BY party_id)
SELECT c.id, c.name, c.email, c.phone_number, c.address,
       CAST(COALESCE(t.p, 0) AS DECIMAL(18,2)) AS total_paid,
       CAST(COALESCE(t.tp, 0) - COALESCE(t.p, 0) AS DECIMAL(18,2)) AS amount_due
FROM client c LEFT JOIN t ON t.party_id = c.id
WHERE c.role = 'supplier'
