WITH numbered AS (
    SELECT row_number() OVER () - 1 AS k FROM shoppers
), drawn AS (
    SELECT k, ('cacq:' || k).crc32() % 100 AS source_draw, ('cgrade:' || k).crc32() % 100 AS grade_draw FROM numbered
)
SELECT k + 1 AS customer_id,
       printf('user%06d@example.com', k + 1) AS email,
       if(('cgen:' || k).crc32() % 2 = 0, 'M', 'F') AS gender,
       (('cby:' || k).crc32() % 45 + 1960)::SMALLINT AS birth_year,
       DATE '2023-01-01' + (('csign:' || k).crc32() % 1095)::INT AS signup_at,
       CASE WHEN source_draw < 35 THEN 'SNS광고' WHEN source_draw < 60 THEN '검색'
            WHEN source_draw < 80 THEN '오가닉' ELSE '추천' END AS acq_source,
       if(('cch:' || k).crc32() % 100 < 65, 'app', 'web') AS signup_channel,
       CASE WHEN grade_draw < 5 THEN 'VIP' WHEN grade_draw < 20 THEN '골드'
            WHEN grade_draw < 50 THEN '실버' ELSE '일반' END AS grade,
       (('creg:' || k).crc32() % 7 + 1)::INT AS region_no,
       printf('%05d', ('azip:' || k).crc32() % 100000) AS zipcode
FROM drawn
