SELECT sale_id,
       coalesce(sum(quantity * unit_price::DECIMAL(24, 2)), 0)::DECIMAL(24, 2) AS gross_amount,
       coalesce(sum(line_discount), 0)::DECIMAL(24, 2) AS discount_amount,
       (gross_amount - discount_amount)::DECIMAL(24, 2) AS net_amount,
       if(sale_status = '정상', round(net_amount * 0.01), 0)::DECIMAL(24, 2) AS point_earned
FROM (SELECT sale_id, sale_status FROM store_sales) LEFT JOIN sale_items USING (sale_id)
GROUP BY sale_id, sale_status
