WITH RECURSIVE walk AS (
    SELECT category_id AS origin, category_id AS reached, parent_id FROM categories
    UNION
    SELECT origin, c.category_id, c.parent_id FROM walk w JOIN categories c ON c.category_id = w.parent_id
), credited AS (
    SELECT origin, reached, quantity, unit_price::BIGINT * quantity - item_discount AS earned
    FROM order_items JOIN web_orders USING (order_id) JOIN products USING (product_id) JOIN walk ON origin = category_id
    WHERE '취소' NOT IN (item_status, order_status)
)
SELECT category_id, name, coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(earned), 0)::BIGINT AS revenue,
       coalesce(sum(earned) FILTER (origin = reached), 0)::BIGINT AS own_revenue
FROM categories LEFT JOIN credited ON reached = category_id
GROUP BY category_id, name
