-- Purchases of Q1 2024 with the supplier's name.
SELECT p.id, p.date, p.supplier_id, c.name AS supplier, p.total_price, p.paid, p.taxes_included
FROM purchase p LEFT JOIN client c ON c.id = p.supplier_id
WHERE p.date >= TIMESTAMP '2024-01-01 00:00:00' AND p.date < TIMESTAMP '2024-04-01 00:00:00'
