-- Every line of a quote with part number, customer name and line total.
WITH l AS (SELECT id, date, customer_id, unnest(lines) AS x, generate_subscripts(lines, 1) - 1 AS pos FROM price_quotas)
SELECT l.id AS quote_id, CAST(pos AS INTEGER) AS pos, l.date, l.customer_id, c.name AS customer, x.product_id, p.part_number,
  x.description, x.quantity, x.price_per_item, CAST(x.quantity * x.price_per_item AS DECIMAL(18,2)) AS total
FROM l LEFT JOIN client c ON c.id = l.customer_id LEFT JOIN product p ON p.id = x.product_id
