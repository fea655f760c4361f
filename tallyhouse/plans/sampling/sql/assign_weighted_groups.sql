SELECT customer_id, (('group:' || customer_id).crc32() % 100)::INT AS bucket,
       CASE WHEN bucket < 5 THEN 1 WHEN bucket < 20 THEN 2 WHEN bucket < 50 THEN 3 ELSE 4 END AS group_no,
       ['A', 'B', 'C'][('variant:' || customer_id).crc32() % 3 + 1] AS variant
FROM shoppers
