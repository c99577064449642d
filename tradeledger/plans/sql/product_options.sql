-- Product picker rows.
SELECT id AS value, part_number AS label, description FROM product
