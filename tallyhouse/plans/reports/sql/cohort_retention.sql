WITH members AS (
    SELECT customer_id, signup_at, date_trunc('month', signup_at)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM shoppers
)
SELECT cohort_month, date_diff('month', signup_at, ordered_at::DATE)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention
FROM members JOIN web_orders USING (customer_id)
WHERE order_status <> '취소' AND ordered_at::DATE >= signup_at
GROUP BY cohort_month, months_since, cohort_size
