WITH entries AS (
    SELECT customer_id AS member_id, signup_at AS valid_from, 0 AS net_amount FROM shoppers
    UNION ALL
    SELECT member_id, greatest(sold_at::DATE, signup_at), net_amount
    FROM store_sales JOIN shoppers ON member_id = customer_id WHERE sale_status = '정상'
), days AS (
    SELECT member_id, valid_from,
           (sum(sum(net_amount)) OVER (PARTITION BY member_id ORDER BY valid_from))::DECIMAL(24, 2) AS spend
    FROM entries GROUP BY member_id, valid_from
), graded AS (
    SELECT *, CASE WHEN spend >= 30000000 THEN 'VIP' WHEN spend >= 10000000 THEN 'BLACK'
                   WHEN spend >= 4000000 THEN 'GOLD' WHEN spend >= 1000000 THEN 'GREEN' ELSE 'WELCOME' END AS grade_name
    FROM days
), changes AS (
    FROM graded QUALIFY grade_name IS DISTINCT FROM lag(grade_name) OVER (PARTITION BY member_id ORDER BY valid_from)
)
SELECT member_id, valid_from, lead(valid_from) OVER (PARTITION BY member_id ORDER BY valid_from) - 1 AS valid_to,
       grade_name, spend
FROM changes
