SELECT order_item_id, middle.parent_id AS root_id, l.quantity AS old_quantity,
       CASE WHEN year(ordered_at) IS DISTINCT FROM 2025 THEN l.quantity
            WHEN root_id = 3 THEN ('rise:' || order_item_id).crc32() % 3 + 1 + l.quantity
            WHEN root_id = 8 AND ('fall:' || order_item_id).crc32() % 100 < 70 THEN 1
            ELSE l.quantity END AS quantity
FROM order_items l
LEFT JOIN web_orders USING (order_id)
LEFT JOIN products USING (product_id)
LEFT JOIN categories leaf USING (category_id)
LEFT JOIN categories middle ON middle.category_id = leaf.parent_id
