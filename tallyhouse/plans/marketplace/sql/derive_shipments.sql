WITH routed AS (
    SELECT order_id,
           (('carr:' || order_id).crc32() % 4 + 1)::INT AS carrier_no,
           (('shipreg:' || order_id).crc32() % 7 + 1)::INT AS region_no,
           if(order_status IN ('배송완료', '배송중'), order_status, '배송준비') AS status,
           ordered_at + to_days(1) AS shipped_at,
           (('dly:' || order_id).crc32() % 3 + 1
            + if(region_no IN (3, 6, 7), ('dlyreg:' || order_id).crc32() % 3 + 2, 0)
            + if(carrier_no = 3, ('dlycarr:' || order_id).crc32() % 3 + 2, 0))::INT AS delay_days
    FROM web_orders WHERE order_status <> '취소'
)
SELECT * EXCLUDE (delay_days),
       if(status = '배송완료', shipped_at + to_days(delay_days), NULL) AS delivered_at, delay_days
FROM routed
