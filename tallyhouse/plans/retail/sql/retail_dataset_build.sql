WITH price_bands (category_no, lowest, steps, step, trend) AS (
    VALUES (0, 800000, 50, 120000, 0), (1, 90000, 40, 12000, 0), (2, 8000, 30, 2000, 2),
           (3, 300000, 40, 50000, -1), (4, 50000, 40, 8000, 0), (5, 40000, 30, 5000, 0)
), drawn AS (
    SELECT k, ('sl_tn:' || k).crc32() % 400 + 1 AS tenant_id, ('sl_seas:' || k).crc32() % 100 AS season,
           ('sl_st:' || k).crc32() % 1000 AS status_draw
    FROM (SELECT row_number() OVER () AS k FROM store_sales)
), slots AS (
    SELECT k AS sale_id, tenant_id, (tenant_id - 1) % 200 + 1 AS department_id,
           CASE WHEN status_draw < 35 THEN '반품' WHEN status_draw < 60 THEN '취소' ELSE '정상' END AS sale_status,
           CASE WHEN season < 20 THEN DATE '2024-12-01' WHEN season < 32 THEN DATE '2024-11-01'
                WHEN season < 42 THEN DATE '2024-02-01'
                ELSE DATE '2023-01-01' + (('sl_d:' || k).crc32() % 1095)::INT END AS day_in_month,
           k * 10 + unnest(range(('it_cnt:' || k).crc32() % 4 + 1)) AS line
    FROM drawn
), picked AS (
    SELECT *, ('it_pidx:' || line).crc32() % 7 * 400 + tenant_id AS product_id
    FROM slots JOIN price_bands ON category_no = ('dept_cat:' || department_id).crc32() % 6
), priced AS (
    SELECT *, ('pd_up:' || product_id).crc32() % steps * step + lowest AS price,
           greatest(('it_qty:' || line).crc32() % 3 + 1
                    + if(day_in_month BETWEEN '2024-07-01' AND '2024-12-31', trend, 0), 1) AS units,
           if(month(day_in_month) >= 11, ('it_dc:' || line).crc32() % 21 + 15, ('it_dc:' || line).crc32() % 13)
               AS percent_off
    FROM picked
)
SELECT sale_id, tenant_id, (department_id - 1) % 30 + 1 AS store_id, sale_status, count(*) AS line_count,
       sum(price * units)::DECIMAL(14, 2) AS gross_amount,
       sum((price * percent_off + 50) // 100)::DECIMAL(14, 2) AS discount_amount,
       (gross_amount - discount_amount)::DECIMAL(14, 2) AS net_amount,
       if(sale_status = '정상', round(net_amount * 0.01), 0)::DECIMAL(12, 2) AS point_earned
FROM priced GROUP BY sale_id, tenant_id, department_id, sale_status
