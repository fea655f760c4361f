WITH slots AS (
    SELECT sale_id, tenant_id, sold_at,
           sale_id * 10 + unnest(range(('it_cnt:' || sale_id).crc32() % 4 + 1)) AS line
    FROM store_sales
), shelf AS (
    SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY product_id) - 1 AS place FROM store_products
), picked AS (
    SELECT line, sale_id, product_id, unit_price,
           if(sold_at::DATE BETWEEN '2024-07-01' AND '2024-12-31',
              CASE dept_category WHEN 'FOOD' THEN 2 WHEN 'ELECTRONICS' THEN -1 ELSE 0 END, 0) AS trend,
           if(month(sold_at) >= 11, ('it_dc:' || line).crc32() % 21 + 15, ('it_dc:' || line).crc32() % 13)
               AS percent_off
    FROM slots JOIN shelf ON shelf.tenant_id = slots.tenant_id AND place = ('it_pidx:' || line).crc32() % 7
)
SELECT line AS sale_item_id, sale_id, product_id,
       greatest(('it_qty:' || line).crc32() % 3 + 1 + trend, 1)::INT AS quantity, unit_price,
       round(unit_price * 0.01 * percent_off)::DECIMAL(12, 2) AS line_discount
FROM picked
