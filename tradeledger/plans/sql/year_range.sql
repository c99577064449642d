-- First and last year of each dated table (active sales only).
SELECT 'sale' AS table_name, CAST(MIN(YEAR(date)) AS INTEGER) AS min_year, CAST(MAX(YEAR(date)) AS INTEGER) AS max_year FROM sale WHERE is_active
UNION ALL SELECT 'purchase', MIN(YEAR(date)), MAX(YEAR(date)) FROM purchase
UNION ALL SELECT 'payment_customer', MIN(YEAR(date)), MAX(YEAR(date)) FROM payment_customer
UNION ALL SELECT 'payment_supplier', MIN(YEAR(date)), MAX(YEAR(date)) FROM payment_supplier
UNION ALL SELECT 'order_customer', MIN(YEAR(date)), MAX(YEAR(date)) FROM order_customer
UNION ALL SELECT 'order_supplier', MIN(YEAR(date)), MAX(YEAR(date)) FROM order_supplier
UNION ALL SELECT 'reallocation', MIN(YEAR(date)), MAX(YEAR(date)) FROM reallocation
