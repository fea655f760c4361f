SELECT product_id, list_price,
       round(list_price * 0.01 * (('pcost:' || product_id).crc32() % 36 + 40))::INT AS cost
FROM products
