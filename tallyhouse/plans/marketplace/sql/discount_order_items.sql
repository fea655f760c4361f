SELECT order_item_id,
       ('oidiscflag:' || order_item_id).crc32() % 100 < 30 AS chosen,
       if(chosen,
          round(unit_price::BIGINT * quantity * 0.01 * (('oidisc:' || order_item_id).crc32() % 16 + 5)::INT),
          l.item_discount)::BIGINT AS item_discount
FROM order_items l
