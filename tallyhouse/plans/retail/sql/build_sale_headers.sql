WITH drawn AS (
    SELECT k, ('sl_tn:' || k).crc32() % 400 + 1 AS tenant_id, ('sl_seas:' || k).crc32() % 100 AS season,
           ('sl_st:' || k).crc32() % 1000 AS status_draw
    FROM (SELECT row_number() OVER () AS k FROM store_sales)
)
SELECT k AS sale_id, (tenant_id - 1) % 200 % 30 + 1 AS store_id, tenant_id,
       if(('sl_mb0:' || k).crc32() % 100 >= 12,
          ('sl_mb:' || k).crc32() % (SELECT greatest(count(*), 1) FROM shoppers) + 1, NULL) AS member_id,
       ('sl_emp:' || k).crc32() % 3000 + 1 AS employee_id,
       (CASE WHEN season < 20 THEN DATE '2024-12-01' + (('sl_dec:' || k).crc32() % 31)::INT
             WHEN season < 32 THEN DATE '2024-11-01' + (('sl_nov:' || k).crc32() % 30)::INT
             WHEN season < 42 THEN DATE '2024-02-01' + (('sl_feb:' || k).crc32() % 14)::INT
             ELSE DATE '2023-01-01' + (('sl_d:' || k).crc32() % 1095)::INT END)::TIMESTAMP AS sold_at,
       ['카드', '현금', '상품권', '간편결제'][('sl_pm:' || k).crc32() % 4 + 1] AS payment_method,
       CASE WHEN status_draw < 35 THEN '반품' WHEN status_draw < 60 THEN '취소' ELSE '정상' END AS sale_status
FROM drawn
