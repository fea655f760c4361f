WITH cells AS (
    SELECT make_date(year(sold_at), if(month(sold_at) < 7, 1, 7), 1) AS half_year, dept_category, sum(quantity) AS sold
    FROM sale_items JOIN store_sales USING (sale_id) JOIN store_products USING (product_id)
    WHERE sale_status <> '취소' GROUP BY ALL
), grid AS (
    SELECT unnest((SELECT list(DISTINCT half_year) FROM cells)) AS half_year, dept_category
    FROM (SELECT DISTINCT dept_category FROM cells)
), shares AS (
    SELECT half_year, dept_category, coalesce(sold, 0)::BIGINT AS units,
           units / nullif(sum(sold) OVER (PARTITION BY half_year), 0) AS share
    FROM grid LEFT JOIN cells USING (half_year, dept_category)
)
SELECT later.*, later.share - earlier.share AS share_change
FROM shares later
LEFT JOIN shares earlier
    ON earlier.dept_category = later.dept_category AND earlier.half_year + to_months(6) = later.half_year
