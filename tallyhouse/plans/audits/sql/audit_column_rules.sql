WITH counted (table_name, column_name, rule, violations) AS (
    SELECT 'web_sessions', 'device', 'not_null', count(*) FROM web_sessions WHERE device IS NULL
    UNION ALL SELECT 'web_sessions', 'channel', 'not_null', count(*) FROM web_sessions WHERE channel IS NULL
    UNION ALL SELECT 'web_sessions', 'started_at', 'not_null', count(*) FROM web_sessions WHERE started_at IS NULL
    UNION ALL SELECT 'web_sessions', 'duration_sec', 'not_null', count(*) FROM web_sessions WHERE duration_sec IS NULL
    UNION ALL SELECT 'web_sessions', 'is_bounce', 'not_null', count(*) FROM web_sessions WHERE is_bounce IS NULL
    UNION ALL SELECT 'web_sessions', 'did_order', 'not_null', count(*) FROM web_sessions WHERE did_order IS NULL
    UNION ALL SELECT 'web_sessions', 'device', 'width', count(*) FROM web_sessions WHERE length(device) > 10
    UNION ALL SELECT 'web_sessions', 'channel', 'width', count(*) FROM web_sessions WHERE length(channel) > 10
    UNION ALL SELECT 'titles', 'title', 'width', count(*) FROM titles WHERE length(title) > 60
    UNION ALL SELECT 'web_sessions', 'device', 'values', count(*) FROM web_sessions
        WHERE device NOT IN ('mobile', 'desktop', 'tablet')
    UNION ALL SELECT 'web_sessions', 'channel', 'values', count(*) FROM web_sessions
        WHERE channel NOT IN ('검색', 'SNS광고', '추천', '오가닉', '직접')
    UNION ALL SELECT 'web_sessions', 'is_bounce', 'values', count(*) FROM web_sessions WHERE is_bounce NOT IN (0, 1)
    UNION ALL SELECT 'web_sessions', 'did_order', 'values', count(*) FROM web_sessions WHERE did_order NOT IN (0, 1)
    UNION ALL SELECT 'web_orders', 'order_status', 'values', count(*) FROM web_orders
        WHERE order_status NOT IN ('결제완료', '배송중', '배송완료', '취소', '부분취소')
    UNION ALL SELECT 'web_orders', 'channel', 'values', count(*) FROM web_orders WHERE channel NOT IN ('app', 'web')
    UNION ALL SELECT 'order_items', 'item_status', 'values', count(*) FROM order_items
        WHERE item_status NOT IN ('정상', '취소', '반품')
    UNION ALL SELECT 'store_sales', 'sale_status', 'values', count(*) FROM store_sales
        WHERE sale_status NOT IN ('정상', '취소', '반품')
)
SELECT * FROM counted
