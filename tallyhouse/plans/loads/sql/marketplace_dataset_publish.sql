WITH sessions AS (
    SELECT DISTINCT * FROM web_sessions
), entries (table_name, moment, measure) AS (
    SELECT 'orders', ordered_at, total_amount FROM web_orders
    UNION ALL SELECT 'shipments', shipment.shipped_at, shipment.delay_days FROM web_orders WHERE shipment IS NOT NULL
    UNION ALL SELECT 'coupon_redemptions', redemption.redeemed_at, redemption.discount_applied
    FROM web_orders WHERE redemption IS NOT NULL
    UNION ALL SELECT 'order_items', NULL, quantity FROM order_items
    UNION ALL SELECT 'reviews', review.created_at, review.rating FROM order_items WHERE review IS NOT NULL
    UNION ALL SELECT 'returns', request.requested_at, request.refund_amount
    FROM (SELECT unnest(return_requests) AS request FROM order_items) WHERE request IS NOT NULL
    UNION ALL SELECT 'sessions', started_at, duration_sec FROM sessions
    UNION ALL SELECT 'carts', started_at, NULL FROM sessions WHERE cart_status IS NOT NULL
    UNION ALL SELECT 'cart_items', started_at, line.quantity
    FROM (SELECT started_at, unnest(cart_lines) AS line FROM sessions WHERE cart_status IS NOT NULL)
    WHERE line IS NOT NULL
)
SELECT table_name, date_trunc('month', moment)::DATE AS month_start, count(*) AS row_count,
       coalesce(sum(measure), 0)::BIGINT AS measure_sum
FROM entries GROUP BY ALL
