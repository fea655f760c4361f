SELECT order_item_id, date_trunc('month', ordered_at)::DATE AS order_month, order_id, order_status, o.customer_id, grade,
       acq_source, l.product_id, l.seller_id, p.category_id, middle.parent_id AS root_id, item_status, quantity,
       unit_price::BIGINT * quantity - item_discount AS line_amount, quantity::BIGINT * cost AS goods_cost,
       coalesce(list_sum([r.refund_amount FOR r IN return_requests IF r.status IN ('완료', '접수')]), 0)::BIGINT
           AS refund_amount,
       review.rating::INT AS rating, shipment.delay_days AS delay_days
FROM order_items l JOIN web_orders o USING (order_id)
LEFT JOIN shoppers s ON s.customer_id = o.customer_id
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN categories leaf ON leaf.category_id = p.category_id
LEFT JOIN categories middle ON middle.category_id = leaf.parent_id
