SELECT shipment.delay_days, count(*) AS reviews, avg(review.rating) AS mean_rating,
       avg((review.rating <= 3)::INT) AS low_share
FROM order_items LEFT JOIN web_orders USING (order_id) WHERE review.rating IS NOT NULL GROUP BY ALL
