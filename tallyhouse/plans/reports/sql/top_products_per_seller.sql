SELECT seller_id, product_id, count(*) AS line_count,
       (rank() OVER (PARTITION BY seller_id ORDER BY count(*) DESC))::INT AS place
FROM order_items WHERE item_status <> '취소'
GROUP BY seller_id, product_id QUALIFY place <= 3
