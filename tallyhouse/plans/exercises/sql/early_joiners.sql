SELECT customer_id, customer_name, grade, signup_at,
       avg(signup_at - DATE '1970-01-01') OVER (PARTITION BY grade) AS grade_mean_day
FROM shoppers QUALIFY signup_at - DATE '1970-01-01' < grade_mean_day
