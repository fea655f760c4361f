SELECT customer_id, count(*) AS order_count, count(*) >= 2 AS is_repeat, min(ordered_at) AS first_order_at,
       max(ordered_at) AS last_order_at, sum(total_amount)::BIGINT AS revenue
FROM web_orders WHERE order_status <> '취소' GROUP BY customer_id
