-- All subcategories with the name of their category.
SELECT s.id, s.name, s.category_id, c.name AS category
FROM dimension s LEFT JOIN dimension c ON c.kind = 'category' AND c.id = s.category_id WHERE s.kind = 'subcategory'
