WITH charges AS (
    SELECT sale_id, quantity * unit_price::DECIMAL(20, 2) - line_discount AS charge FROM sale_items
)
SELECT customer_id, customer_name
FROM shoppers
WHERE customer_id IN (
    SELECT member_id FROM charges JOIN store_sales USING (sale_id) WHERE charge > (SELECT avg(charge) FROM charges)
)
