-- Documents of all parties whose name contains 'cafe', ignoring case and accents.
WITH c AS (SELECT id, name FROM client WHERE contains(strip_accents(lower(name)), 'cafe')),
d AS (SELECT 'sale' AS kind, id, date, customer_id AS party_id, total_price, paid,
    CASE WHEN sale_type THEN official_id WHEN NOT sale_type THEN unofficial_id END AS number FROM sale
  UNION ALL SELECT 'purchase', id, date, supplier_id, total_price, paid, NULL FROM purchase
  UNION ALL SELECT 'receipt', id, date, customer_id, NULL, amount, NULL FROM (SELECT DISTINCT * FROM payment_customer)
  UNION ALL SELECT 'payment', id, date, supplier_id, NULL, amount, NULL FROM (SELECT DISTINCT * FROM payment_supplier)
  UNION ALL SELECT 'quote', id, date, customer_id, total_price, NULL, NULL FROM price_quotas)
SELECT kind, d.id, date, party_id, c.name AS party, total_price, paid, number FROM d JOIN c ON c.id = party_id
