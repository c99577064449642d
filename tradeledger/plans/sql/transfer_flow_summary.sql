-- Per product and location: quantity moved in and out by the transfer log.
WITH r AS (SELECT DISTINCT * FROM reallocation WHERE product_id IS NOT NULL AND quantity IS NOT NULL),
legs AS (
  SELECT product_id, CASE WHEN from_loc = 'store' THEN 'store'
                          ELSE 'warehouse ' || CAST(from_warehouse_id AS VARCHAR) END AS location,
         0 AS qin, quantity AS qout FROM r
  UNION ALL
  SELECT product_id, CASE WHEN to_loc = 'store' THEN 'store'
                          ELSE 'warehouse ' || CAST(to_warehouse_id AS VARCHAR) END,
         quantity, 0 FROM r)
SELECT product_id, location, CAST(SUM(qin) AS BIGINT) AS moved_in, CAST(SUM(qout) AS BIGINT) AS moved_out
FROM legs WHERE location IS NOT NULL GROUP BY product_id, location
