-- Headline counts.
SELECT (SELECT COUNT(*) FROM client WHERE role = 'supplier') AS suppliers,
       (SELECT COUNT(*) FROM client WHERE role = 'customer') AS customers,
       (SELECT COUNT(*) FROM purchase) AS purchases,
       (SELECT COUNT(*) FROM sale WHERE is_active) AS sales,
       (SELECT COUNT(*) FROM product) AS products
