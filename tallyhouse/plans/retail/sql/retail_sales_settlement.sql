WITH slots AS (
    SELECT sale_id, tenant_id, sold_at,
           sale_id * 10 + unnest(range(('it_cnt:' || sale_id).crc32() % 4 + 1)) AS line
    FROM store_sales
), shelf AS (
    SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY product_id) - 1 AS place FROM store_products
), picked AS (
    SELECT line, sale_id, unit_price,
           if(sold_at::DATE BETWEEN '2024-07-01' AND '2024-12-31',
              CASE dept_category WHEN 'FOOD' THEN 2 WHEN 'ELECTRONICS' THEN -1 ELSE 0 END, 0) AS trend,
           greatest(('it_qty:' || line).crc32() % 3 + 1 + trend, 1) AS units,
           if(month(sold_at) >= 11, ('it_dc:' || line).crc32() % 21 + 15, ('it_dc:' || line).crc32() % 13)
               AS percent_off
    FROM slots JOIN shelf ON shelf.tenant_id = slots.tenant_id AND place = ('it_pidx:' || line).crc32() % 7
)
SELECT sale_id, count(line) AS line_count,
       coalesce(sum(units * unit_price), 0)::DECIMAL(24, 2) AS gross_amount,
       coalesce(sum(round(unit_price * 0.01 * percent_off)), 0)::DECIMAL(24, 2) AS discount_amount,
       (gross_amount - discount_amount)::DECIMAL(24, 2) AS net_amount,
       if(sale_status = '정상', round(net_amount * 0.01), 0)::DECIMAL(24, 2) AS point_earned
FROM (SELECT sale_id, sale_status FROM store_sales) LEFT JOIN picked USING (sale_id)
GROUP BY sale_id, sale_status
