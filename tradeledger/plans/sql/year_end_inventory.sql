-- Stock of every part when 2023 ended and its cost, purchases used up from the latest back.
WITH o AS (SELECT DISTINCT * FROM order_customer), s AS (SELECT id, CAST(store_qt
  + coalesce((SELECT sum(quantity) FROM product_warehouse WHERE product_id = p.id), 0)
  + coalesce((SELECT sum(quantity) FROM o JOIN sale ON sale.id = o.sale_id AND is_active WHERE product_id = p.id AND o.date >= TIMESTAMP '2024-01-01'), 0)
  - coalesce((SELECT sum(quantity) FROM order_supplier WHERE product_id = p.id AND date >= TIMESTAMP '2024-01-01'), 0) AS BIGINT) AS stock FROM product p),
l AS (SELECT product_id, quantity, price_per_item, coalesce(sum(quantity) OVER (PARTITION BY product_id ORDER BY date DESC NULLS LAST, id DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS later FROM order_supplier
  WHERE (date IS NULL OR date < TIMESTAMP '2024-01-01') AND price_per_item IS NOT NULL AND quantity > 0),
u AS (SELECT s.id, sum(greatest(0, least(quantity, stock - later))) AS used,
    sum(greatest(0, least(quantity, stock - later)) * price_per_item) AS value FROM s JOIN l ON l.product_id = s.id GROUP BY s.id)
SELECT id AS product_id, stock, CASE WHEN stock IS NOT NULL THEN CAST(coalesce(value, 0) AS DECIMAL(18,2)) END AS value,
  CASE WHEN stock IS NOT NULL THEN CAST(greatest(stock, 0) - coalesce(used, 0) AS BIGINT) END AS unpriced FROM s LEFT JOIN u USING (id)
