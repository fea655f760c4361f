SELECT row_number() OVER (ORDER BY order_item_id) AS review_id, order_item_id, customer_id, product_id,
       if(shipment.delay_days >= 6,
          ('rvbad:' || order_item_id).crc32() % 3 + 1,
          ('rvgood:' || order_item_id).crc32() % 2 + 4)::TINYINT AS rating,
       (('rvphoto:' || order_item_id).crc32() % 100 < 35)::TINYINT AS has_photo,
       ordered_at + to_days((('rvdt:' || order_item_id).crc32() % 20 + 5)::INT) AS created_at
FROM order_items JOIN web_orders USING (order_id)
WHERE item_status = '정상' AND ('rvflag:' || order_item_id).crc32() % 100 < 35
