-- Purchases per calendar day of Q1 2024.
SELECT CAST(date AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS purchases FROM purchase
WHERE date >= TIMESTAMP '2024-01-01 00:00:00' AND date < TIMESTAMP '2024-04-01 00:00:00'
GROUP BY 1
