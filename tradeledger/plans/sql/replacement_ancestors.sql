-- Every product with itself and each older part its chain reaches, stopping before a repeat.
WITH RECURSIVE e AS (SELECT id, replaces_id AS parent FROM product
                     WHERE replaces_id IN (SELECT id FROM product)),
walk(id, ancestor_id, depth, path) AS (
  SELECT id, id, 0, [id] FROM product
  UNION ALL
  SELECT w.id, e.parent, w.depth + 1, list_append(w.path, e.parent)
  FROM walk w JOIN e ON e.id = w.ancestor_id
  WHERE NOT list_contains(w.path, e.parent))
SELECT id, ancestor_id, CAST(depth AS INTEGER) AS depth FROM walk
