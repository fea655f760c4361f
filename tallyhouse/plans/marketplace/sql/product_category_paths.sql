SELECT p.product_id, p.category_id, leaf.name AS leaf_name,
       leaf.parent_id AS middle_id, middle.name AS middle_name,
       middle.parent_id AS root_id, root.name AS root_name
FROM products p
LEFT JOIN categories leaf ON leaf.category_id = p.category_id
LEFT JOIN categories middle ON middle.category_id = leaf.parent_id
LEFT JOIN categories root ON root.category_id = middle.parent_id
