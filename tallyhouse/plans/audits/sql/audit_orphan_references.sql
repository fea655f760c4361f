WITH children (child_table, child_column, missing_key, parent_table) AS (
    SELECT 'categories', 'parent_id', parent_id, 'categories' FROM categories
    UNION ALL SELECT 'products', 'category_id', category_id, 'categories' FROM products
    UNION ALL SELECT 'order_items', 'product_id', product_id, 'products' FROM order_items
    UNION ALL SELECT 'order_items', 'order_id', order_id, 'web_orders' FROM order_items
    UNION ALL SELECT 'web_orders', 'customer_id', customer_id, 'shoppers' FROM web_orders
    UNION ALL SELECT 'web_sessions', 'customer_id', customer_id, 'shoppers' FROM web_sessions
    UNION ALL SELECT 'store_sales', 'member_id', member_id, 'shoppers' FROM store_sales
    UNION ALL SELECT 'watch_history', 'user_id', user_id, 'shoppers' FROM watch_history
    UNION ALL SELECT 'store_products', 'store_id', store_id, 'stores' FROM store_products
    UNION ALL SELECT 'store_sales', 'store_id', store_id, 'stores' FROM store_sales
    UNION ALL SELECT 'sale_items', 'sale_id', sale_id, 'store_sales' FROM sale_items
    UNION ALL SELECT 'sale_items', 'product_id', product_id, 'store_products' FROM sale_items
    UNION ALL SELECT 'watch_history', 'content_id', content_id, 'titles' FROM watch_history
), parents (parent_table, missing_key) AS (
    SELECT 'categories', category_id FROM categories
    UNION ALL SELECT 'products', product_id FROM products
    UNION ALL SELECT 'web_orders', order_id FROM web_orders
    UNION ALL SELECT 'shoppers', customer_id FROM shoppers
    UNION ALL SELECT 'stores', store_id FROM stores
    UNION ALL SELECT 'store_sales', sale_id FROM store_sales
    UNION ALL SELECT 'store_products', product_id FROM store_products
    UNION ALL SELECT 'titles', content_id FROM titles
)
SELECT child_table, child_column, missing_key, count(*) AS row_count
FROM children ANTI JOIN parents USING (parent_table, missing_key)
WHERE missing_key IS NOT NULL
GROUP BY ALL
