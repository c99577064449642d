-- Employee 1's active sales of Q1 2024 with customer names.
SELECT s.id, s.date, s.customer_id, c.name AS customer, s.total_price, s.paid
FROM sale s LEFT JOIN client c ON c.id = s.customer_id
WHERE s.is_active AND s.id IN (SELECT sale_id FROM sale_employee_association WHERE employee_id = 1)
  AND s.date >= TIMESTAMP '2024-01-01 00:00:00' AND s.date < TIMESTAMP '2024-04-01 00:00:00'
