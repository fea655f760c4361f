WITH revenues AS (
    SELECT store_id, coalesce(sum(net_amount) FILTER (sale_status <> '취소'), 0) AS revenue
    FROM stores LEFT JOIN store_sales USING (store_id) GROUP BY ALL
), rated AS (
    SELECT category_id, avg(review.rating) AS mean_rating
    FROM order_items JOIN products USING (product_id) JOIN categories USING (category_id) GROUP BY ALL
), signups AS (
    SELECT customer_id, grade, signup_at - DATE '1970-01-01' AS signup_day FROM shoppers
)
SELECT 1 AS exercise, customer_id AS entity_id FROM shoppers
WHERE customer_id IN (
    SELECT customer_id FROM web_orders WHERE total_amount > (SELECT avg(total_amount) FROM web_orders)
)
UNION ALL SELECT 2, store_id FROM revenues WHERE revenue > (SELECT avg(revenue) FROM revenues)
UNION ALL SELECT 3, category_id FROM rated WHERE mean_rating = (SELECT max(mean_rating) FROM rated)
UNION ALL SELECT 4, product_id FROM products ANTI JOIN order_items USING (product_id)
UNION ALL SELECT 5, customer_id FROM signups QUALIFY signup_day < avg(signup_day) OVER (PARTITION BY grade)
