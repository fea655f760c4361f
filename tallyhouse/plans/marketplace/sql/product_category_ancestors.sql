WITH RECURSIVE walk AS (
    SELECT category_id AS origin, category_id AS ancestor_id, parent_id, [category_id] AS visited FROM categories
    UNION ALL
    SELECT w.origin, c.category_id, c.parent_id, list_append(w.visited, c.category_id)
    FROM walk w JOIN categories c ON c.category_id = w.parent_id
    WHERE NOT list_contains(w.visited, c.category_id)
)
SELECT product_id, ancestor_id, (len(visited) - 1)::INT AS distance, parent_id IS NULL AS is_root
FROM products JOIN walk ON origin = category_id
