-- Transfers of product 1 during 2024 with labelled ends.
SELECT r.id, r.date, r.quantity,
       CASE WHEN r.from_loc = 'store' THEN 'store' ELSE fw.name END AS from_label,
       CASE WHEN r.to_loc = 'store' THEN 'store' ELSE tw.name END AS to_label
FROM (SELECT DISTINCT * FROM reallocation) r
LEFT JOIN warehouse fw ON fw.id = r.from_warehouse_id
LEFT JOIN warehouse tw ON tw.id = r.to_warehouse_id
WHERE r.product_id = 1
  AND r.date >= TIMESTAMP '2024-01-01 00:00:00' AND r.date < TIMESTAMP '2025-01-01 00:00:00'
