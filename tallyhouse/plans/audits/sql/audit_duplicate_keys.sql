WITH all_keys (table_name, key_value) AS (
    SELECT 'web_orders', order_id FROM web_orders
    UNION ALL SELECT 'order_items', order_item_id FROM order_items
    UNION ALL SELECT 'web_sessions', session_id FROM web_sessions
    UNION ALL SELECT 'store_sales', sale_id FROM store_sales
    UNION ALL SELECT 'sale_items', sale_item_id FROM sale_items
    UNION ALL SELECT 'watch_history', watch_id FROM watch_history
)
SELECT table_name, key_value, count(*) AS row_count
FROM all_keys GROUP BY ALL HAVING count(*) > 1 OR key_value IS NULL
