WITH standing AS (
    SELECT redemption.coupon_id, coalesce(redemption.discount_applied, 0) AS applied, total_amount,
           avg(total_amount) FILTER (redemption.coupon_id IS NULL) OVER () AS baseline
    FROM web_orders WHERE order_status <> '취소'
)
SELECT coupon_id, count(*) AS redemptions, sum(total_amount)::BIGINT AS revenue, sum(applied)::BIGINT AS coupon_cost,
       revenue / nullif(coupon_cost, 0) AS revenue_per_cost,
       if(baseline IS NULL, NULL, sum(if(total_amount > baseline, applied, 0)) / nullif(coupon_cost, 0))
           AS large_order_share
FROM standing WHERE coupon_id IS NOT NULL GROUP BY coupon_id, baseline
