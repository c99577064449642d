-- Every purchase line with part number, supplier name and line total.
SELECT l.id, l.purchase_id, l.date, l.product_id, p.part_number, l.supplier_id, c.name AS supplier,
       l.quantity, l.price_per_item, CAST(l.quantity * l.price_per_item AS DECIMAL(18,2)) AS total
FROM order_supplier l LEFT JOIN product p ON p.id = l.product_id LEFT JOIN client c ON c.id = l.supplier_id
