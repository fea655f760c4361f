WITH accepted AS (
    SELECT order_item_id, coalesce(sum(refund_amount), 0) AS refunded
    FROM (SELECT order_item_id, unnest(return_requests, recursive := true) FROM order_items)
    WHERE status IN ('완료', '접수') GROUP BY order_item_id
)
SELECT middle.parent_id AS root_id, count(*) AS line_count, count(refunded) AS returned_lines,
       returned_lines / line_count AS return_rate, coalesce(sum(refunded), 0)::BIGINT AS refund_amount
FROM order_items
LEFT JOIN accepted USING (order_item_id)
LEFT JOIN products USING (product_id)
LEFT JOIN categories leaf USING (category_id)
LEFT JOIN categories middle ON middle.category_id = leaf.parent_id
GROUP BY root_id
