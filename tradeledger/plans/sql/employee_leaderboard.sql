-- Active sales credited to each staff member.
SELECT a.employee_id, CAST(COUNT(DISTINCT a.sale_id) AS BIGINT) AS total_sales
FROM sale_employee_association a JOIN sale s ON s.id = a.sale_id
WHERE s.is_active GROUP BY a.employee_id
