WITH corrected AS (
    SELECT order_id, item_status,
           coalesce(round(list_price * 0.01 * (('oirealp:' || order_item_id).crc32() % 31 + 70)),
                    unit_price)::BIGINT AS price,
           if(('oidiscflag:' || order_item_id).crc32() % 100 < 30,
              round(price * quantity * 0.01 * (('oidisc:' || order_item_id).crc32() % 16 + 5)::INT),
              item_discount)::BIGINT AS discount,
           CASE WHEN year(ordered_at) <> 2025 THEN quantity
                WHEN middle.parent_id = 3 THEN ('rise:' || order_item_id).crc32() % 3 + 1 + quantity
                WHEN middle.parent_id = 8 AND ('fall:' || order_item_id).crc32() % 100 < 70 THEN 1
                ELSE quantity END AS units
    FROM order_items
    JOIN web_orders USING (order_id)
    LEFT JOIN products USING (product_id)
    LEFT JOIN categories leaf USING (category_id)
    LEFT JOIN categories middle ON middle.category_id = leaf.parent_id
), sums AS (
    SELECT order_id,
           coalesce(sum(price * units) FILTER (item_status <> '취소'), 0) AS gross,
           coalesce(sum(discount) FILTER (item_status <> '취소'), 0) AS discount
    FROM corrected GROUP BY order_id
), posted AS (
    SELECT order_id, shipping_fee::BIGINT AS fee,
           coalesce(gross, items_amount)::BIGINT AS items,
           coalesce(discount, discount_amount)::BIGINT AS taken_off,
           coalesce(gross - discount + shipping_fee, total_amount)::BIGINT AS total,
           items - taken_off >= 50000 AND fee > 0 AS waived
    FROM web_orders LEFT JOIN sums USING (order_id)
)
SELECT order_id, items AS items_amount, taken_off AS discount_amount, if(waived, 0, fee) AS shipping_fee,
       if(waived, items - taken_off, total) AS total_amount
FROM posted
