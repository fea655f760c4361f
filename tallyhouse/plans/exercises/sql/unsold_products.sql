SELECT product_id, product_name, seller_id, list_price FROM products ANTI JOIN order_items USING (product_id)
