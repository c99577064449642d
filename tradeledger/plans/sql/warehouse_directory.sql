-- Warehouses whose name contains 'DEPOT' ignoring case and accents.
SELECT id, name, address FROM warehouse
WHERE contains(strip_accents(lower(name)), 'depot')
