SELECT product_id, product_name, count(*) AS line_count
FROM sale_items JOIN store_products USING (product_id)
GROUP BY product_id, product_name QUALIFY rank() OVER (ORDER BY line_count DESC) = 1
