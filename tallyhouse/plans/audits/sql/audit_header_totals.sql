WITH figures AS (
    SELECT 'web' AS source, o.order_id AS header_id,
           items_amount AS stored_gross, coalesce(sum(unit_price::BIGINT * quantity), 0)::BIGINT AS line_gross,
           discount_amount AS stored_discount, coalesce(sum(item_discount), 0)::BIGINT AS line_discount,
           total_amount AS stored_total, shipping_fee AS fee
    FROM web_orders o LEFT JOIN order_items l ON l.order_id = o.order_id AND item_status <> '취소'
    GROUP BY ALL
    UNION ALL
    SELECT 'store', sale_id, gross_amount, coalesce(sum(quantity * unit_price::DECIMAL(24, 2)), 0),
           discount_amount, coalesce(sum(line_discount), 0), net_amount, 0
    FROM store_sales LEFT JOIN sale_items USING (sale_id)
    GROUP BY ALL
), compared AS (
    SELECT * EXCLUDE (fee), line_gross - line_discount + fee AS line_total FROM figures
)
SELECT source, header_id,
       stored_gross::DECIMAL(24, 2) AS stored_gross, line_gross::DECIMAL(24, 2) AS line_gross,
       stored_discount::DECIMAL(24, 2) AS stored_discount, line_discount::DECIMAL(24, 2) AS line_discount,
       stored_total::DECIMAL(24, 2) AS stored_total, line_total::DECIMAL(24, 2) AS line_total
FROM compared
WHERE stored_gross <> line_gross OR stored_discount <> line_discount OR stored_total <> line_total
