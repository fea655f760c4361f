WITH standing AS (
    SELECT order_id, date_trunc('month', ordered_at)::DATE AS order_month FROM web_orders WHERE order_status <> '취소'
), peaks AS (
    SELECT order_month FROM standing GROUP BY order_month QUALIFY count(*) > avg(count(*)) OVER ()
)
SELECT order_month, middle.parent_id AS root_id, count(*) AS line_count,
       sum(unit_price::BIGINT * quantity - item_discount)::BIGINT AS revenue,
       sum((unit_price::BIGINT - cost) * quantity - item_discount)::BIGINT AS margin,
       coalesce(sum(list_sum([r.refund_amount FOR r IN return_requests IF r.status IN ('완료', '접수')])), 0)::BIGINT
           AS refund_amount
FROM order_items l JOIN standing USING (order_id) JOIN peaks USING (order_month)
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN categories leaf ON leaf.category_id = p.category_id
LEFT JOIN categories middle ON middle.category_id = leaf.parent_id
WHERE item_status <> '취소'
GROUP BY ALL
