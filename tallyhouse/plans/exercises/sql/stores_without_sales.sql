SELECT store_id, store_name, opened_at FROM stores WHERE store_id NOT IN (SELECT store_id FROM store_sales)
