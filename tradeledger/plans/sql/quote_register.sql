-- Quotes of the first quarter of 2024 with their customer and terms.
SELECT q.id, q.date, customer_id, c.name AS customer, total_price,
  nullif(regexp_replace(payment, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS payment,
  nullif(regexp_replace(supply_period, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS supply_period,
  nullif(regexp_replace(supply_place, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS supply_place,
  nullif(regexp_replace(attachment_period, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS attachment_period, len(lines) AS n_lines
FROM price_quotas q LEFT JOIN client c ON c.id = customer_id
WHERE q.date >= TIMESTAMP '2024-01-01' AND q.date < TIMESTAMP '2024-04-01'
