WITH levels AS (
    SELECT (4 - bit_count(grouping(is_capital_area, region_id, district_id, st.store_id)))::INT AS level,
           is_capital_area, region_id, district_id, st.store_id, count(sale_id) AS sale_count,
           coalesce(sum(net_amount), 0)::DECIMAL(24, 2) AS revenue
    FROM stores st LEFT JOIN store_sales s ON s.store_id = st.store_id AND sale_status <> '취소'
    GROUP BY ROLLUP (is_capital_area, region_id, district_id, st.store_id)
)
SELECT *, revenue / (SELECT nullif(revenue, 0) FROM levels WHERE level = 0) AS share FROM levels
