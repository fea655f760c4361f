WITH size AS (
    SELECT count(*) AS total, greatest(count(*) // 10, 1) AS sellers, greatest(count(*) // 100, 1) AS top_sellers
    FROM products
), numbered AS (
    SELECT unnest(range(total)) AS k, sellers, top_sellers FROM size
)
SELECT k + 1 AS product_id,
       1 + if(('pslr_w:' || k).crc32() % 100 < 60,
              ('pslr_top:' || k).crc32() % top_sellers,
              ('pslr_all:' || k).crc32() % sellers) AS seller_id,
       ('pcat:' || k).crc32() % 240 + 61 AS category_id,
       (category_id - 61) % 50 + 11 AS middle_id,
       (middle_id - 11) % 10 + 1 AS root_id,
       printf('BRAND%03d', ('pbrand:' || k).crc32() % 300 + 1) AS brand,
       (('pprice:' || k).crc32() % 200 * 1000 + 1000)::INT AS list_price,
       CASE ('pstat:' || k).crc32() % 10 WHEN 8 THEN '품절' WHEN 9 THEN '단종' ELSE '판매중' END AS status,
       DATE '2022-01-01' + (('plaunch:' || k).crc32() % 1400)::INT AS launched_at
FROM numbered
