WITH shelf AS (
    SELECT *, row_number() OVER (ORDER BY product_id) - 1 AS place FROM store_products
), numbered AS (
    SELECT unnest(range(count(*) * 40)) + 1 AS k, count(*) AS places FROM store_products
)
SELECT k AS snapshot_id, store_id, product_id,
       make_date(2024, ('iv_dt:' || k).crc32() % 12 + 1, 1) AS snapshot_date,
       if(('iv_stk:' || k).crc32() % 100 < if(dept_category = 'FOOD', 25, 10),
          ('iv_low:' || k).crc32() % 8, ('iv_oh:' || k).crc32() % 180 + 20)::INT AS on_hand_qty,
       (('iv_sf:' || k).crc32() % 20 + 10)::INT AS safety_qty
FROM numbered JOIN shelf ON place = ('iv_pid:' || k).crc32() % places
