-- The five most frequent companions of each part on active sales.
WITH l AS (SELECT DISTINCT sale_id, product_id FROM order_customer WHERE product_id IS NOT NULL
  AND sale_id IN (SELECT id FROM sale WHERE is_active)),
c AS (SELECT a.product_id, b.product_id AS partner_id, count(*) AS sales FROM l a JOIN l b ON a.sale_id = b.sale_id
  AND a.product_id <> b.product_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY sales DESC, partner_id) AS rank FROM c)
SELECT product_id, CAST(rank AS INTEGER) AS rank, partner_id, sales,
  sales / (SELECT count(*) FROM l WHERE l.product_id = r.product_id) AS share
FROM r WHERE rank <= 5
