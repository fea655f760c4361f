SELECT order_id AS payment_id, order_id, payment_method AS method,
       (('pg:' || order_id).crc32() % 5 + 1)::INT AS provider_no,
       total_amount AS amount,
       if(order_status IN ('취소', '부분취소'), order_status, '승인') AS status,
       ordered_at + to_seconds(('paid:' || order_id).crc32() % 600) AS paid_at
FROM web_orders
