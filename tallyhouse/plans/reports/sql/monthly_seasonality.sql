WITH facts (source, moment, amount) AS (
    SELECT 'store', sold_at, net_amount FROM store_sales WHERE sale_status <> '취소'
    UNION ALL SELECT 'web', ordered_at, total_amount FROM web_orders WHERE order_status <> '취소'
), monthly AS (
    SELECT source, date_trunc('month', moment)::DATE AS month_start, count(*) AS transactions,
           sum(amount)::DECIMAL(24, 2) AS revenue
    FROM facts GROUP BY ALL
)
SELECT *, revenue / nullif(avg(revenue) OVER (PARTITION BY source, year(month_start)), 0) AS season_index FROM monthly
