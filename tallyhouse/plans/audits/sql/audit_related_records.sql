SELECT 'categories' AS table_name, 'depth' AS rule, c.category_id AS row_id
FROM categories c LEFT JOIN categories p ON p.category_id = c.parent_id
WHERE c.depth <> CASE WHEN c.parent_id IS NULL THEN 1 ELSE p.depth::INT + 1 END
UNION ALL
SELECT 'products', 'category_level', product_id FROM products JOIN categories USING (category_id) WHERE depth <> 3
UNION ALL
SELECT 'web_orders', 'shipment', order_id FROM web_orders WHERE (shipment IS NOT NULL) = (order_status = '취소')
UNION ALL
SELECT 'web_orders', 'coupon', order_id FROM web_orders
WHERE redemption IS NOT NULL AND (order_status = '취소' OR discount_amount <= 0)
UNION ALL
SELECT 'order_items', 'seller', order_item_id FROM order_items l JOIN products p USING (product_id)
WHERE l.seller_id <> p.seller_id
UNION ALL
SELECT 'order_items', 'review', order_item_id FROM order_items WHERE review IS NOT NULL AND item_status <> '정상'
UNION ALL
SELECT 'order_items', 'request', order_item_id FROM order_items
WHERE item_status IN ('취소', '반품') AND coalesce(len([1 FOR r IN return_requests IF r IS NOT NULL]), 0) = 0
UNION ALL
SELECT 'order_items', 'refund', order_item_id FROM order_items
WHERE list_sum([r.refund_amount FOR r IN return_requests IF r.status = '완료'])
    > unit_price::BIGINT * quantity - item_discount
UNION ALL
SELECT 'store_sales', 'store', sale_id FROM store_sales
SEMI JOIN store_products anywhere USING (tenant_id) ANTI JOIN store_products here USING (tenant_id, store_id)
UNION ALL
SELECT 'sale_items', 'tenant', sale_item_id
FROM sale_items JOIN store_sales s USING (sale_id) JOIN store_products p USING (product_id)
WHERE s.tenant_id <> p.tenant_id
