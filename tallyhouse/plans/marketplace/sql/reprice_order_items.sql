SELECT order_item_id, l.product_id, p.product_id IS NOT NULL AS matched,
       coalesce(round(list_price * 0.01 * (('oirealp:' || order_item_id).crc32() % 31 + 70))::INT,
                l.unit_price) AS unit_price
FROM order_items l LEFT JOIN products p ON p.product_id = l.product_id
