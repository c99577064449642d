-- Suppliers and pages of 20 needed to list them.
SELECT CAST(COUNT(*) AS BIGINT) AS suppliers, CAST(CEIL(COUNT(*) / 20.0) AS BIGINT) AS pages
FROM client WHERE role = 'supplier'
