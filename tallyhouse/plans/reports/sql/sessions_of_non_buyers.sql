SELECT 'web' AS buyer_list, session_id, customer_id
FROM web_sessions WHERE customer_id NOT IN (SELECT customer_id FROM web_orders)
UNION
SELECT 'store', session_id, customer_id
FROM web_sessions WHERE customer_id NOT IN (SELECT member_id FROM store_sales)
