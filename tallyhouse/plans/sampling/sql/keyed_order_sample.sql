SELECT order_id, (('sample:' || order_id).crc32() % 100)::INT AS bucket, customer_id, ordered_at, total_amount
FROM web_orders WHERE bucket < 30
