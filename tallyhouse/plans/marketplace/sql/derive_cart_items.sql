WITH opened AS (
    SELECT DISTINCT session_id AS cart_id, started_at FROM web_sessions WHERE cart_status IS NOT NULL
), slots AS (
    SELECT *, cart_id || ':' || slot AS k
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS slot FROM opened)
    WHERE ('cislot' || slot || ':' || cart_id).crc32() % 100 < [100, 70, 45, 25][slot]
), shelf AS (
    SELECT product_id, row_number() OVER (ORDER BY product_id) - 1 AS place FROM products
), drawn AS (
    SELECT *, ('ciprod:' || k).crc32() % (SELECT greatest(count(*), 1) FROM products) AS place FROM slots
)
SELECT row_number() OVER (ORDER BY cart_id, slot) AS cart_item_id, cart_id, slot, product_id,
       (('ciqty:' || k).crc32() % 3 + 1)::INT AS quantity, started_at AS added_at
FROM drawn JOIN shelf USING (place)
