WITH numbered AS (
    SELECT row_number() OVER () - 1 AS k, (SELECT greatest(count(*), 1) FROM shoppers) AS customer_count
    FROM web_orders
), drawn AS (
    SELECT *, ('ostat:' || k).crc32() % 100 AS status_draw, ('omonth:' || k).crc32() % 1000 AS month_draw
    FROM numbered
), dated AS (
    SELECT *, len(list_filter([190, 320, 380, 440, 500, 560, 620, 680, 740, 810, 880],
                              lambda bound: bound <= month_draw)) AS months_after_november
    FROM drawn
)
SELECT k + 1 AS order_id,
       1 + if(('ocust_w:' || k).crc32() % 100 < 50,
              ('ocust_top:' || k).crc32() % greatest(customer_count // 10, 1),
              ('ocust_all:' || k).crc32() % customer_count) AS customer_id,
       make_timestamp(('oyear:' || k).crc32() % 3 + 2023, (months_after_november + 10) % 12 + 1,
                      ('oday:' || k).crc32() % 28 + 1, ('ohour:' || k).crc32() % 24, 0, 0) AS ordered_at,
       CASE WHEN status_draw < 80 THEN '배송완료' WHEN status_draw < 90 THEN '배송중'
            WHEN status_draw < 95 THEN '결제완료' WHEN status_draw < 98 THEN '부분취소' ELSE '취소' END AS order_status,
       ['카드', '간편결제', '계좌이체', '포인트'][('opay:' || k).crc32() % 4 + 1] AS payment_method,
       if(('ochan:' || k).crc32() % 100 < 65, 'app', 'web') AS channel,
       if(('oship:' || k).crc32() % 100 < 70, 0, 3000) AS shipping_fee
FROM dated
