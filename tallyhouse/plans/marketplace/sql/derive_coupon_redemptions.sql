SELECT row_number() OVER (ORDER BY order_id) AS redemption_id,
       ('crcp:' || order_id).crc32() % 150 + 1 AS coupon_id, customer_id, order_id,
       greatest(round(discount_amount * 0.01 * (('crval:' || order_id).crc32() % 51 + 50)), 1000)::INT
           AS discount_applied,
       ordered_at + to_seconds(('crdt:' || order_id).crc32() % 120) AS redeemed_at
FROM web_orders
WHERE order_status <> '취소' AND discount_amount > 0 AND ('crflag:' || order_id).crc32() % 100 < 40
