SELECT customer_id, customer_name
FROM shoppers
WHERE customer_id IN (
    SELECT customer_id FROM web_orders WHERE total_amount > (SELECT avg(total_amount) FROM web_orders)
)
