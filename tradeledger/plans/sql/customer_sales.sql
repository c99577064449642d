-- Customer 1's active official sales of 2024 with staff.
WITH e AS (SELECT sale_id, list_sort(list(DISTINCT employee_id)) AS ids
           FROM sale_employee_association GROUP BY sale_id)
SELECT s.id, s.date, c.name AS customer, s.total_price, s.paid, s.official_id,
       COALESCE(e.ids, CAST([] AS BIGINT[])) AS employee_ids
FROM sale s LEFT JOIN client c ON c.id = s.customer_id LEFT JOIN e ON e.sale_id = s.id
WHERE s.customer_id = 1 AND s.is_active AND s.sale_type
  AND s.date >= TIMESTAMP '2024-01-01 00:00:00' AND s.date < TIMESTAMP '2025-01-01 00:00:00'
