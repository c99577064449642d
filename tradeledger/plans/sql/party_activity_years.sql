-- First and last year of ledger entries for every customer and supplier.
WITH ce AS (SELECT customer_id AS pid, date FROM sale WHERE is_active
            UNION ALL SELECT customer_id, date FROM payment_customer),
se AS (SELECT supplier_id AS pid, date FROM purchase
       UNION ALL SELECT supplier_id, date FROM payment_supplier)
SELECT 'customer' AS side, c.id, CAST(MIN(YEAR(ce.date)) AS INTEGER) AS min_year,
       CAST(MAX(YEAR(ce.date)) AS INTEGER) AS max_year
FROM client c LEFT JOIN ce ON ce.pid = c.id WHERE c.role = 'customer' GROUP BY c.id
UNION ALL
SELECT 'supplier', c.id, CAST(MIN(YEAR(se.date)) AS INTEGER), CAST(MAX(YEAR(se.date)) AS INTEGER)
FROM client c LEFT JOIN se ON se.pid = c.id WHERE c.role = 'supplier' GROUP BY c.id
