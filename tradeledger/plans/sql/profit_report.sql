-- Revenue, cost and profit by month, category and brand; cost by the latest purchase up to each sold line.
WITH l AS (SELECT o.*, (SELECT price_per_item FROM order_supplier b WHERE b.product_id = o.product_id AND b.date <= o.date
    AND price_per_item IS NOT NULL ORDER BY b.date DESC, b.id DESC LIMIT 1) AS unit
  FROM (SELECT DISTINCT * FROM order_customer) o JOIN sale s ON s.id = o.sale_id AND s.is_active
  WHERE quantity IS NOT NULL AND price_per_item IS NOT NULL),
g AS (SELECT CAST(date_trunc('month', l.date) AS DATE) AS month, d.category_id, p.brand_id, sum(quantity * price_per_item) AS revenue,
    coalesce(sum(quantity * price_per_item) FILTER (unit IS NULL), 0) AS uncosted, coalesce(sum(quantity * unit), 0) AS cost
  FROM l LEFT JOIN product p ON p.id = l.product_id LEFT JOIN dimension d ON d.kind = 'subcategory' AND d.id = p.subcategory_id GROUP BY ALL)
SELECT month, g.category_id, c.name AS category, brand_id, b.name AS brand, CAST(revenue AS DECIMAL(18,2)) AS revenue,
  CAST(uncosted AS DECIMAL(18,2)) AS uncosted, CAST(cost AS DECIMAL(18,2)) AS cost, CAST(revenue - uncosted - cost AS DECIMAL(18,2)) AS profit
FROM g LEFT JOIN dimension c ON c.kind = 'category' AND c.id = g.category_id LEFT JOIN dimension b ON b.kind = 'brand' AND b.id = brand_id
