WITH judged AS (
    SELECT order_id, unit_price::BIGINT * quantity - item_discount AS charge,
           CASE middle.parent_id WHEN 1 THEN 60 WHEN 2 THEN 25 ELSE 12 END AS return_limit,
           middle.category_id IS NOT NULL
               AND if(item_status = '정상', ('rflag:' || order_item_id).crc32() % 1000 < return_limit,
                      item_status IN ('취소', '반품')) AS returned,
           item_status = '정상' AND ('rvflag:' || order_item_id).crc32() % 100 < 35 AS reviewed
    FROM order_items
    LEFT JOIN products USING (product_id)
    LEFT JOIN categories leaf USING (category_id)
    LEFT JOIN categories middle ON middle.category_id = leaf.parent_id
), per_order AS (
    SELECT order_id, count(*) FILTER (returned) AS returned_lines, sum(charge) FILTER (returned) AS refunds,
           count(*) FILTER (reviewed) AS reviewed_lines
    FROM judged GROUP BY order_id
)
SELECT order_id, total_amount::BIGINT AS paid_amount, (order_status <> '취소')::BIGINT AS shipment_count,
       coalesce(returned_lines, 0) AS return_count, coalesce(refunds, 0)::BIGINT AS refund_amount,
       coalesce(reviewed_lines, 0) AS review_count,
       if(order_status <> '취소' AND discount_amount > 0 AND ('crflag:' || order_id).crc32() % 100 < 40,
          greatest(round(discount_amount * 0.01 * (('crval:' || order_id).crc32() % 51 + 50)), 1000),
          0)::BIGINT AS coupon_discount
FROM web_orders LEFT JOIN per_order USING (order_id)
