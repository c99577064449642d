-- Categories that each supplier is listed under or has delivered.
WITH l AS (SELECT DISTINCT supplier_id, category_id FROM dimension WHERE kind = 'supplier_category'
  AND supplier_id IS NOT NULL AND category_id IS NOT NULL),
b AS (SELECT o.supplier_id, s.category_id, count(DISTINCT o.product_id) AS parts, sum(o.quantity * o.price_per_item) AS spent,
    max(o.date) AS last_bought FROM order_supplier o JOIN product p ON p.id = o.product_id
  JOIN dimension s ON s.kind = 'subcategory' AND s.id = p.subcategory_id
  WHERE o.supplier_id IS NOT NULL AND s.category_id IS NOT NULL GROUP BY ALL),
k AS (SELECT supplier_id, category_id FROM l UNION SELECT supplier_id, category_id FROM b)
SELECT supplier_id, c.name AS supplier, category_id, d.name AS category, l.supplier_id IS NOT NULL AS listed,
  coalesce(parts, 0) AS parts, CAST(coalesce(spent, 0) AS DECIMAL(18,2)) AS spent, last_bought
FROM k LEFT JOIN l USING (supplier_id, category_id) LEFT JOIN b USING (supplier_id, category_id)
LEFT JOIN client c ON c.id = supplier_id LEFT JOIN dimension d ON d.kind = 'category' AND d.id = category_id
