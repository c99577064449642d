-- Pairs of clients whose cleaned names are equal ignoring case and accents.
WITH c AS (SELECT id, name, regexp_replace(name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS clean FROM client),
k AS (SELECT id, name, strip_accents(lower(clean)) AS k FROM c WHERE clean IS NOT NULL AND clean <> '')
SELECT a.id AS id_a, b.id AS id_b, a.name AS name_a, b.name AS name_b
FROM k a JOIN k b ON a.k = b.k AND a.id < b.id
