WITH revenues AS (
    SELECT seller_id, sum(unit_price::BIGINT * quantity - item_discount)::BIGINT AS revenue
    FROM order_items JOIN web_orders USING (order_id)
    WHERE '취소' NOT IN (item_status, order_status) GROUP BY seller_id
)
SELECT *, row_number() OVER ranked AS place, (sum(revenue) OVER ranked)::BIGINT AS cumulative_revenue,
       cumulative_revenue / nullif(sum(revenue) OVER (), 0) AS cumulative_share,
       place / count(*) OVER () AS seller_share
FROM revenues WINDOW ranked AS (ORDER BY revenue DESC, seller_id)
