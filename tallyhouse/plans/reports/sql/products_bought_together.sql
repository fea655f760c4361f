WITH baskets AS (
    SELECT DISTINCT order_id, product_id FROM order_items JOIN web_orders USING (order_id)
    WHERE item_status <> '취소' AND order_status <> '취소'
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders, count(DISTINCT order_id) OVER () AS total FROM baskets
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders, a.orders AS orders_a,
       b.orders AS orders_b, pair_orders / a.total AS support, pair_orders / a.orders AS confidence_a_to_b,
       pair_orders / b.orders AS confidence_b_to_a, pair_orders * a.total / (a.orders * b.orders) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders, a.total HAVING count(*) > 1
