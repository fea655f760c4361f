WITH per_customer AS (
    SELECT s.customer_id, acq_source, count(order_id) AS placed, coalesce(sum(total_amount), 0) AS spent
    FROM shoppers s LEFT JOIN web_orders o ON o.customer_id = s.customer_id AND order_status <> '취소'
    GROUP BY ALL
)
SELECT acq_source, count(*) AS customers, count(*) FILTER (placed >= 1) AS buyers,
       count(*) FILTER (placed >= 2) AS repeat_buyers, sum(spent)::BIGINT AS revenue,
       buyers / customers AS buyer_rate, repeat_buyers / nullif(buyers, 0) AS repeat_rate,
       revenue / customers AS revenue_per_customer
FROM per_customer GROUP BY acq_source
