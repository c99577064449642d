-- For every reference column: NULL rows, dangling rows and distinct dangling values.
WITH oc AS (SELECT DISTINCT * FROM order_customer), pc AS (SELECT DISTINCT * FROM payment_customer),
ps AS (SELECT DISTINCT * FROM payment_supplier), r AS (SELECT DISTINCT * FROM reallocation),
refs AS (
  SELECT 'sale.customer_id' AS source, 'client.id' AS target, customer_id AS v, customer_id IN (SELECT id FROM client) AS hit FROM sale
  UNION ALL SELECT 'order_customer.customer_id', 'client.id', customer_id, customer_id IN (SELECT id FROM client) FROM oc
  UNION ALL SELECT 'payment_customer.customer_id', 'client.id', customer_id, customer_id IN (SELECT id FROM client) FROM pc
  UNION ALL SELECT 'purchase.supplier_id', 'client.id', supplier_id, supplier_id IN (SELECT id FROM client) FROM purchase
  UNION ALL SELECT 'order_supplier.supplier_id', 'client.id', supplier_id, supplier_id IN (SELECT id FROM client) FROM order_supplier
  UNION ALL SELECT 'payment_supplier.supplier_id', 'client.id', supplier_id, supplier_id IN (SELECT id FROM client) FROM ps
  UNION ALL SELECT 'order_customer.sale_id', 'sale.id', sale_id, sale_id IN (SELECT id FROM sale) FROM oc
  UNION ALL SELECT 'sale_employee_association.sale_id', 'sale.id', sale_id, sale_id IN (SELECT id FROM sale) FROM sale_employee_association
  UNION ALL SELECT 'order_supplier.purchase_id', 'purchase.id', purchase_id, purchase_id IN (SELECT id FROM purchase) FROM order_supplier
  UNION ALL SELECT 'product_warehouse.product_id', 'product.id', product_id, product_id IN (SELECT id FROM product) FROM product_warehouse
  UNION ALL SELECT 'reallocation.product_id', 'product.id', product_id, product_id IN (SELECT id FROM product) FROM r
  UNION ALL SELECT 'order_customer.product_id', 'product.id', product_id, product_id IN (SELECT id FROM product) FROM oc
  UNION ALL SELECT 'order_supplier.product_id', 'product.id', product_id, product_id IN (SELECT id FROM product) FROM order_supplier
  UNION ALL SELECT 'product.replaces_id', 'product.id', replaces_id, replaces_id IN (SELECT id FROM product) FROM product
  UNION ALL SELECT 'product.root_replacement_id', 'product.id', root_replacement_id, root_replacement_id IN (SELECT id FROM product) FROM product
  UNION ALL SELECT 'product_warehouse.warehouse_id', 'warehouse.id', warehouse_id, warehouse_id IN (SELECT id FROM warehouse) FROM product_warehouse
  UNION ALL SELECT 'reallocation.from_warehouse_id', 'warehouse.id', from_warehouse_id, from_warehouse_id IN (SELECT id FROM warehouse) FROM r
  UNION ALL SELECT 'reallocation.to_warehouse_id', 'warehouse.id', to_warehouse_id, to_warehouse_id IN (SELECT id FROM warehouse) FROM r)
SELECT source, target, CAST(COUNT(*) FILTER (WHERE v IS NULL) AS BIGINT) AS null_rows,
       CAST(COUNT(*) FILTER (WHERE v IS NOT NULL AND NOT hit) AS BIGINT) AS dangling_rows,
       CAST(COUNT(DISTINCT v) FILTER (WHERE v IS NOT NULL AND NOT hit) AS BIGINT) AS dangling_values
FROM refs GROUP BY source, target
