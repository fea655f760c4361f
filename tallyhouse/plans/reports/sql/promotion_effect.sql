WITH listed AS (
    SELECT store_id, generate_subscripts(promotions, 1)::INT AS entry_no, unnest(promotions, recursive := true)
    FROM stores
), sold AS (
    SELECT s.store_id, dept_category, sold_at::DATE AS sold_on, quantity * l.unit_price::DECIMAL(20, 2) AS gross,
           line_discount AS discount
    FROM sale_items l JOIN store_sales s USING (sale_id) JOIN store_products USING (product_id)
    WHERE sale_status <> '취소'
), met AS (
    SELECT *, sold_on BETWEEN start_date AND end_date AS is_during,
           start_date - sold_on BETWEEN 1 AND end_date - start_date + 1 AS is_before
    FROM listed LEFT JOIN sold USING (store_id, dept_category)
    WHERE end_date >= start_date
)
SELECT store_id, entry_no, promotion_id,
       coalesce(sum(gross - discount) FILTER (is_during), 0)::DECIMAL(24, 2) AS revenue_during,
       coalesce(sum(gross - discount) FILTER (is_before), 0)::DECIMAL(24, 2) AS revenue_before,
       sum(discount) FILTER (is_during) / nullif(sum(gross) FILTER (is_during), 0) AS discount_rate_during,
       sum(discount) FILTER (is_before) / nullif(sum(gross) FILTER (is_before), 0) AS discount_rate_before
FROM met GROUP BY store_id, entry_no, promotion_id
