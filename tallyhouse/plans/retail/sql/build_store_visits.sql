WITH drawn AS (
    SELECT k, ('vs_seas:' || k).crc32() % 100 AS season
    FROM (SELECT unnest(range(count(*) * 3 // 5)) + 1 AS k FROM store_sales)
)
SELECT k AS visit_id,
       ('vs_mb:' || k).crc32() % (SELECT greatest(count(*), 1) FROM shoppers) + 1 AS member_id,
       1 + if(('vs_st:' || k).crc32() % 100 < 60, ('vs_st2:' || k).crc32() % 12, ('vs_st3:' || k).crc32() % 30)
           AS store_id,
       (CASE WHEN season < 18 THEN DATE '2024-12-01' + (('vs_dec:' || k).crc32() % 31)::INT
             WHEN season < 28 THEN DATE '2024-02-01' + (('vs_feb:' || k).crc32() % 14)::INT
             ELSE DATE '2023-01-01' + (('vs_d:' || k).crc32() % 1095)::INT END)::TIMESTAMP AS visited_at,
       (('vs_dw:' || k).crc32() % 170 + 10)::INT AS dwell_min,
       ['오프라인', '앱', '발렛', '픽업'][('vs_ch:' || k).crc32() % 4 + 1] AS channel
FROM drawn
