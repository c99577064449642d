-- Products whose stored family root differs from the root computed from the chain.
WITH RECURSIVE e AS (SELECT id, replaces_id AS parent FROM product
                     WHERE replaces_id IN (SELECT id FROM product)),
walk(id, ancestor_id, path) AS (
  SELECT id, id, [id] FROM product
  UNION ALL
  SELECT w.id, e.parent, list_append(w.path, e.parent)
  FROM walk w JOIN e ON e.id = w.ancestor_id
  WHERE NOT list_contains(w.path, e.parent)),
low AS (SELECT id, MIN(ancestor_id) AS low FROM walk GROUP BY id),
fam AS (SELECT id FROM e UNION SELECT parent FROM e),
computed AS (SELECT low.id, CASE WHEN low.id IN (SELECT id FROM fam) THEN low.low END AS root_id FROM low)
SELECT p.id, p.root_replacement_id AS stored_root, c.root_id AS computed_root
FROM product p JOIN computed c ON c.id = p.id
WHERE p.root_replacement_id IS DISTINCT FROM c.root_id
