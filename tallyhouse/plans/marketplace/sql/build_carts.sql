WITH size AS (
    SELECT count(*) AS order_count, (SELECT greatest(count(*), 1) FROM shoppers) AS customer_count FROM web_orders
), numbered AS (
    SELECT unnest(range(order_count * 4 // 5)) AS k, * FROM size
), drawn AS (
    SELECT *, ('ctst:' || k).crc32() % 100 AS outcome FROM numbered
)
SELECT k + 1 AS cart_id,
       ('ctcust:' || k).crc32() % customer_count + 1 AS customer_id,
       CASE WHEN outcome < 30 THEN '전환' WHEN outcome < 75 THEN '이탈' ELSE '장바구니' END AS status,
       make_timestamp(('ctyr:' || k).crc32() % 3 + 2023, ('ctmo:' || k).crc32() % 12 + 1,
                      ('ctdy:' || k).crc32() % 28 + 1, ('cthr:' || k).crc32() % 24, 0, 0) AS created_at,
       if(outcome < 30, ('ctord:' || k).crc32() % order_count + 1, NULL) AS order_id
FROM drawn
