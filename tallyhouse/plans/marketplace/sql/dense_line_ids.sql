SELECT order_item_id, order_id, row_number() OVER (ORDER BY order_id, order_item_id) AS line_no
FROM order_items
