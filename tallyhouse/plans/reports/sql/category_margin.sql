SELECT category_id, sum(unit_price::BIGINT * quantity - item_discount)::BIGINT AS revenue,
       sum(cost::BIGINT * quantity)::BIGINT AS goods_cost, count(*) FILTER (cost = 0) AS uncosted_lines,
       revenue - goods_cost AS margin, margin / nullif(revenue, 0) AS margin_rate
FROM order_items JOIN web_orders USING (order_id) JOIN products USING (product_id)
WHERE '취소' NOT IN (item_status, order_status)
GROUP BY category_id
