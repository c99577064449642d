-- Groups of clients with one role and name, and how many documents name the merged ones.
WITH c AS (SELECT id, role, strip_accents(lower(regexp_replace(name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) AS k FROM client),
g AS (SELECT min(id) AS survivor_id, list_sort(list(id)) AS ids FROM c WHERE k <> '' GROUP BY k, role HAVING count(*) > 1),
m AS (SELECT survivor_id, unnest(ids[2:]) AS id FROM g),
d AS (SELECT customer_id AS id FROM sale UNION ALL SELECT supplier_id FROM purchase
  UNION ALL SELECT customer_id FROM (SELECT DISTINCT * FROM payment_customer)
  UNION ALL SELECT supplier_id FROM (SELECT DISTINCT * FROM payment_supplier) UNION ALL SELECT customer_id FROM price_quotas)
SELECT survivor_id, client.name, ids[2:] AS merged_ids,
  (SELECT count(*) FROM d JOIN m USING (id) WHERE m.survivor_id = g.survivor_id) AS documents_moved
FROM g JOIN client ON client.id = survivor_id
