SELECT dept_category,
       sum(quantity * l.unit_price::DECIMAL(20, 2) - line_discount)::DECIMAL(24, 2) AS revenue,
       sum(quantity * cost::DECIMAL(20, 2))::DECIMAL(24, 2) AS goods_cost,
       count(*) FILTER (cost = 0) AS uncosted_lines,
       (revenue - goods_cost)::DECIMAL(24, 2) AS margin, margin / nullif(revenue, 0) AS margin_rate
FROM sale_items l JOIN store_sales USING (sale_id) JOIN store_products USING (product_id)
WHERE sale_status <> '취소'
GROUP BY dept_category
