SELECT channel, device, count(*) AS sessions, count(*) FILTER (is_bounce = 1) AS bounces,
       count(*) FILTER (did_order = 1) AS conversions,
       bounces / sessions AS bounce_rate, conversions / sessions AS conversion_rate
FROM (SELECT DISTINCT * FROM web_sessions) GROUP BY channel, device
