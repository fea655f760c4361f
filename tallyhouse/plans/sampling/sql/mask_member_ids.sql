SELECT sale_id, ('sl_mb0:' || sale_id).crc32() % 100 < 12 AS masked, if(masked, NULL, s.member_id) AS member_id,
       store_id, net_amount
FROM store_sales s
