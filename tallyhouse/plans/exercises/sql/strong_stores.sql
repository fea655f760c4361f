WITH revenues AS (
    SELECT store_id, store_name, coalesce(sum(net_amount) FILTER (sale_status <> '취소'), 0)::DECIMAL(24, 2) AS revenue
    FROM stores LEFT JOIN store_sales USING (store_id) GROUP BY ALL
)
SELECT *, avg(revenue) OVER () AS mean_revenue
FROM revenues QUALIFY revenue * (count(*) OVER ())::INT > sum(revenue) OVER ()
