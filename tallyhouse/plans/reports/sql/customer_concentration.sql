WITH revenues AS (
    SELECT customer_id, sum(total_amount)::BIGINT AS revenue FROM web_orders WHERE order_status <> '취소' GROUP BY ALL
)
SELECT *, row_number() OVER ranked AS place, (sum(revenue) OVER ranked)::BIGINT AS cumulative_revenue,
       cumulative_revenue / nullif(sum(revenue) OVER (), 0) AS cumulative_share,
       place / count(*) OVER () AS customer_share
FROM revenues WINDOW ranked AS (ORDER BY revenue DESC, customer_id)
