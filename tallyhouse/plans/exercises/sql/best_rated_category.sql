SELECT category_id, name, count(*) AS review_count, avg(review.rating) AS mean_rating
FROM order_items JOIN products USING (product_id) JOIN categories USING (category_id)
WHERE review.rating IS NOT NULL
GROUP BY category_id, name QUALIFY rank() OVER (ORDER BY mean_rating DESC) = 1
