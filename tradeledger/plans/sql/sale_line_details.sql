-- Every sale line with part number, customer name and line total.
SELECT l.id, l.sale_id, l.date, l.product_id, p.part_number, l.customer_id, c.name AS customer,
       l.quantity, l.price_per_item, CAST(l.quantity * l.price_per_item AS DECIMAL(18,2)) AS total,
       l.description
FROM (SELECT DISTINCT * FROM order_customer) l
LEFT JOIN product p ON p.id = l.product_id LEFT JOIN client c ON c.id = l.customer_id
