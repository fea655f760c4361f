WITH headers AS (
    SELECT order_id,
           ('ostat:' || order_id - 1).crc32() % 100 >= 98 AS cancelled,
           ('oyear:' || order_id - 1).crc32() % 3 = 2 AS in_2025,
           ('oship:' || order_id - 1).crc32() % 100 >= 70 AS pays_shipping
    FROM (SELECT row_number() OVER () AS order_id FROM web_orders)
), slots AS (
    SELECT *, order_id || ':' || slot AS k, row_number() OVER (ORDER BY order_id, slot) AS line
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS slot FROM headers)
    WHERE ('oislot' || slot || ':' || order_id).crc32() % 100 < [100, 60, 40, 22, 12][slot]
), drawn AS (
    SELECT *, ('oiprod:' || k).crc32() % (SELECT greatest(count(*), 1) FROM products) AS place,
           ('oiqty:' || k).crc32() % 3 + 1 AS quantity,
           ('oistat:' || k).crc32() % 100 NOT BETWEEN 90 AND 95 AS charged
    FROM slots
), corrected AS (
    SELECT *,
           (('pprice:' || place).crc32() % 200 + 1) * 10 * (('oirealp:' || line).crc32() % 31 + 70) AS price,
           if(('oidiscflag:' || line).crc32() % 100 < 30,
              (price * quantity * (('oidisc:' || line).crc32() % 16 + 5) + 50) // 100, 0) AS discount,
           ('pcat:' || place).crc32() % 240 % 50 % 10 + 1 AS root_id,
           CASE WHEN in_2025 AND root_id = 3 THEN ('rise:' || line).crc32() % 3 + 1 + quantity
                WHEN in_2025 AND root_id = 8 AND ('fall:' || line).crc32() % 100 < 70 THEN 1
                ELSE quantity END AS units
    FROM drawn
)
SELECT order_id, cancelled, count(*) AS line_count, 1::BIGINT AS payment_count,
       (NOT cancelled)::BIGINT AS shipment_count,
       sum(if(charged, price * units, 0))::BIGINT AS items_amount,
       sum(if(charged, discount, 0))::BIGINT AS discount_amount,
       if(pays_shipping AND items_amount - discount_amount < 50000, 3000, 0)::BIGINT AS shipping_fee,
       items_amount - discount_amount + shipping_fee AS total_amount
FROM corrected GROUP BY order_id, cancelled, pays_shipping
