SELECT row_number() OVER (ORDER BY order_item_id) AS return_id, order_item_id,
       ['단순변심', '사이즈', '불량', '오배송', '배송지연'][('rret:' || order_item_id).crc32() % 5 + 1] AS reason,
       ordered_at + to_days((('rdt:' || order_item_id).crc32() % 10 + 2)::INT) AS requested_at,
       unit_price::BIGINT * quantity - item_discount AS refund_amount,
       CASE ('rstat:' || order_item_id).crc32() % 10 WHEN 8 THEN '접수' WHEN 9 THEN '반려' ELSE '완료' END AS status
FROM order_items
JOIN web_orders USING (order_id)
JOIN products USING (product_id)
JOIN categories leaf USING (category_id)
JOIN categories middle ON middle.category_id = leaf.parent_id
WHERE if(item_status = '정상',
         ('rflag:' || order_item_id).crc32() % 1000 < CASE middle.parent_id WHEN 1 THEN 60 WHEN 2 THEN 25 ELSE 12 END,
         item_status IN ('취소', '반품'))
