SELECT DISTINCT session_id, channel, did_order, (('strata:' || session_id).crc32() % 1000)::INT AS bucket,
       CASE WHEN did_order = 1 THEN 1000 WHEN channel = '추천' THEN 60 WHEN channel = '검색' THEN 25 ELSE 12 END AS rate
FROM web_sessions WHERE bucket < rate
