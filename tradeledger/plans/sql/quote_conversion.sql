-- Quoted parts that stand on a sale to the same customer within 90 days.
WITH q AS (SELECT id, customer_id, date, unnest(lines).product_id AS product_id FROM price_quotas),
p AS (SELECT DISTINCT * FROM q WHERE product_id IS NOT NULL),
b AS (SELECT p.id, p.product_id, min(s.date) AS first FROM p JOIN sale s ON s.is_active AND s.customer_id = p.customer_id
    AND s.date >= p.date AND s.date < p.date + INTERVAL 90 DAY
  JOIN order_customer o ON o.sale_id = s.id AND o.product_id = p.product_id GROUP BY ALL)
SELECT id AS quote_id, customer_id, (SELECT count(*) FROM p WHERE p.id = price_quotas.id) AS parts_quoted,
  (SELECT count(*) FROM b WHERE b.id = price_quotas.id) AS parts_bought,
  (SELECT min(first) FROM b WHERE b.id = price_quotas.id) AS first_sale
FROM price_quotas
