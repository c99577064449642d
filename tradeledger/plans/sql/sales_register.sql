-- Sales of Q1 2024 in every state with customer name and staff.
WITH e AS (SELECT sale_id, list_sort(list(DISTINCT employee_id)) AS ids
           FROM sale_employee_association GROUP BY sale_id)
SELECT s.id, s.date, s.customer_id, c.name AS customer, s.total_price, s.paid, s.sale_type, s.is_active,
       s.official_id, s.unofficial_id, COALESCE(e.ids, CAST([] AS BIGINT[])) AS employee_ids
FROM sale s LEFT JOIN client c ON c.id = s.customer_id LEFT JOIN e ON e.sale_id = s.id
WHERE s.date >= TIMESTAMP '2024-01-01 00:00:00' AND s.date < TIMESTAMP '2024-04-01 00:00:00'
