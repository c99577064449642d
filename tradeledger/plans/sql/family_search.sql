-- Products matching 'timing belt' plus every product of their stored families.
WITH m AS (SELECT *, COALESCE(contains(strip_accents(lower(part_number)), 'timing belt'), false)
                  OR COALESCE(contains(strip_accents(lower(description)), 'timing belt'), false) AS matched
           FROM product)
SELECT id, part_number, description, root_replacement_id, matched FROM m
WHERE matched OR root_replacement_id IN (SELECT root_replacement_id FROM m
                                         WHERE matched AND root_replacement_id IS NOT NULL)
