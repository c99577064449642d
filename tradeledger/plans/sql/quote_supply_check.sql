-- Stock for each quoted part, and the newest part of its family with enough of its own.
WITH w AS (SELECT id AS quote_id, x.product_id, CAST(coalesce(sum(x.quantity), 0) AS BIGINT) AS wanted
  FROM (SELECT id, unnest(lines) AS x FROM price_quotas) WHERE x.product_id IS NOT NULL GROUP BY ALL),
s AS (SELECT id, root_replacement_id AS family, CAST(store_qt + coalesce((SELECT sum(quantity) FROM product_warehouse
    WHERE product_id = product.id), 0) AS BIGINT) AS stock FROM product),
j AS (SELECT w.*, s.stock, s.family, coalesce(s.stock >= w.wanted, false) AS deliverable FROM w LEFT JOIN s ON s.id = w.product_id)
SELECT quote_id, product_id, wanted, stock, deliverable, CASE WHEN NOT deliverable THEN
  (SELECT max(id) FROM s WHERE s.family = j.family AND s.stock >= j.wanted) END AS substitute_id FROM j
