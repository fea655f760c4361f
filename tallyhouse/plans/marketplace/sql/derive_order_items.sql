WITH slots AS (
    SELECT *, order_id || ':' || slot AS k
    FROM (SELECT order_id, unnest([1, 2, 3, 4, 5]) AS slot FROM web_orders)
    WHERE ('oislot' || slot || ':' || order_id).crc32() % 100 < [100, 60, 40, 22, 12][slot]
), shelf AS (
    SELECT product_id, seller_id, row_number() OVER (ORDER BY product_id) - 1 AS place FROM products
), drawn AS (
    SELECT *, ('oiprod:' || k).crc32() % (SELECT greatest(count(*), 1) FROM products) AS place,
           ('oistat:' || k).crc32() % 100 AS status_draw
    FROM slots
)
SELECT row_number() OVER (ORDER BY order_id, slot) AS order_item_id, order_id, slot, product_id, seller_id,
       (('oiqty:' || k).crc32() % 3 + 1)::INT AS quantity,
       (('oiprice:' || k).crc32() % 200 * 1000 + 1000)::INT AS unit_price,
       0 AS item_discount,
       CASE WHEN status_draw < 90 THEN '정상' WHEN status_draw < 96 THEN '취소' ELSE '반품' END AS item_status
FROM drawn JOIN shelf USING (place)
