WITH sums AS (
    SELECT order_id,
           coalesce(sum(unit_price::BIGINT * quantity) FILTER (item_status <> '취소'), 0) AS gross,
           coalesce(sum(item_discount) FILTER (item_status <> '취소'), 0) AS discount
    FROM order_items GROUP BY ALL
), posted AS (
    SELECT order_id, shipping_fee::BIGINT AS fee,
           coalesce(gross, items_amount)::BIGINT AS items,
           coalesce(discount, discount_amount)::BIGINT AS taken_off,
           coalesce(gross - discount + shipping_fee, total_amount)::BIGINT AS total,
           items - taken_off >= 50000 AND fee > 0 AS waived
    FROM web_orders LEFT JOIN sums USING (order_id)
)
SELECT order_id, items AS items_amount, taken_off AS discount_amount, if(waived, 0, fee) AS shipping_fee,
       if(waived, items - taken_off, total) AS total_amount, waived
FROM posted
