WITH gaps AS (
    SELECT 'web' AS source, ordered_at AS moment,
           items_amount - coalesce(sum(unit_price::BIGINT * quantity), 0)::BIGINT AS gross_gap,
           discount_amount - coalesce(sum(item_discount), 0)::BIGINT AS discount_gap,
           total_amount::BIGINT - shipping_fee - coalesce(sum(unit_price::BIGINT * quantity - item_discount), 0)::BIGINT
               AS excess
    FROM web_orders o LEFT JOIN order_items l ON l.order_id = o.order_id AND item_status <> '취소'
    GROUP BY o.order_id, ordered_at, items_amount, discount_amount, total_amount, shipping_fee
    UNION ALL
    SELECT 'store', sold_at, gross_amount - coalesce(sum(quantity * unit_price::DECIMAL(24, 2)), 0),
           discount_amount - coalesce(sum(line_discount), 0),
           net_amount - coalesce(sum(quantity * unit_price::DECIMAL(24, 2) - line_discount), 0)
    FROM store_sales LEFT JOIN sale_items USING (sale_id)
    GROUP BY sale_id, sold_at, gross_amount, discount_amount, net_amount
)
SELECT source, date_trunc('month', moment)::DATE AS month_start, count(*) AS headers,
       sum(greatest(excess, 0))::DECIMAL(24, 2) AS overstated, sum(greatest(-excess, 0))::DECIMAL(24, 2) AS understated
FROM gaps WHERE gross_gap <> 0 OR discount_gap <> 0 OR excess <> 0
GROUP BY ALL
