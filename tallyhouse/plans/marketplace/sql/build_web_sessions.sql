WITH numbered AS (
    SELECT row_number() OVER () - 1 AS k FROM web_sessions
), drawn AS (
    SELECT k,
           ('schan:' || k).crc32() % 5 + 1 AS channel_no,
           ('smonth:' || k).crc32() % 1000 AS month_draw,
           ('sbnc:' || k).crc32() % 100 < if(channel_no = 2, 65, 40) AS bounced
    FROM numbered
), dated AS (
    SELECT *, len(list_filter([180, 300, 360, 420, 480, 540, 600, 660, 720, 790, 870],
                              lambda bound: bound <= month_draw)) AS months_after_november
    FROM drawn
)
SELECT k + 1 AS session_id,
       if(('scust_w:' || k).crc32() % 100 < 70,
          ('scust:' || k).crc32() % (SELECT greatest(count(*), 1) FROM shoppers) + 1, NULL) AS customer_id,
       ['mobile', 'desktop', 'tablet'][('sdev:' || k).crc32() % 3 + 1] AS device,
       ['검색', 'SNS광고', '추천', '오가닉', '직접'][channel_no] AS channel,
       make_timestamp(('syear:' || k).crc32() % 3 + 2023, (months_after_november + 10) % 12 + 1,
                      ('sday:' || k).crc32() % 28 + 1, ('shour:' || k).crc32() % 24, 0, 0) AS started_at,
       if(bounced, ('sdur_b:' || k).crc32() % 40 + 5, ('sdur:' || k).crc32() % 1800 + 60)::INT AS duration_sec,
       bounced::TINYINT AS is_bounce,
       (('sord:' || k).crc32() % 1000 < [90, 35, 110, 70, 80][channel_no])::TINYINT AS did_order
FROM dated
