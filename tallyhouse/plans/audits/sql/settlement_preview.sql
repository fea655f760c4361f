WITH order_sums AS (
    SELECT order_id,
           coalesce(sum(unit_price::BIGINT * quantity) FILTER (item_status <> '취소'), 0) AS gross,
           coalesce(sum(item_discount) FILTER (item_status <> '취소'), 0) AS discount
    FROM order_items GROUP BY ALL
), posted_orders AS (
    SELECT *, coalesce(gross, items_amount) AS items, coalesce(discount, discount_amount) AS taken_off,
           coalesce(gross - discount + shipping_fee, total_amount) AS total,
           items - taken_off >= 50000 AND shipping_fee > 0 AS waived
    FROM web_orders LEFT JOIN order_sums USING (order_id)
), sale_sums AS (
    SELECT sale_id, coalesce(sum(quantity * unit_price::DECIMAL(24, 2)), 0)::DECIMAL(24, 2) AS gross,
           coalesce(sum(line_discount), 0)::DECIMAL(24, 2) AS discount
    FROM store_sales LEFT JOIN sale_items USING (sale_id) GROUP BY ALL
), compared AS (
    SELECT 'web' AS source, order_id AS header_id,
           unnest(['items_amount', 'discount_amount', 'shipping_fee', 'total_amount']) AS column_name,
           unnest([items_amount, discount_amount, shipping_fee, total_amount])::VARCHAR AS old_value,
           unnest([items, taken_off, if(waived, 0, shipping_fee), if(waived, items - taken_off, total)])::VARCHAR
               AS new_value
    FROM posted_orders
    UNION ALL
    SELECT 'store', sale_id, unnest(['gross_amount', 'discount_amount', 'net_amount', 'point_earned']),
           unnest([gross_amount, discount_amount, net_amount, point_earned])::DECIMAL(24, 2)::VARCHAR,
           unnest([gross, discount, gross - discount, if(sale_status = '정상', round((gross - discount) * 0.01), 0)])
               ::DECIMAL(24, 2)::VARCHAR
    FROM store_sales JOIN sale_sums USING (sale_id)
)
SELECT * FROM compared WHERE old_value <> new_value
