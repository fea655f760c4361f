WITH timed AS (
    SELECT user_id, customer_name, watch_minutes
    FROM (SELECT DISTINCT * FROM watch_history) JOIN shoppers ON customer_id = user_id
    WHERE watch_minutes IS NOT NULL
), viewers AS (
    SELECT user_id, customer_name, sum(watch_minutes)::BIGINT AS total_minutes, count(*) AS viewings
    FROM timed GROUP BY ALL
)
SELECT 'total' AS basis, * FROM viewers WHERE total_minutes > (SELECT avg(total_minutes) FROM viewers)
UNION ALL
SELECT 'view', * FROM viewers WHERE total_minutes / viewings > (SELECT avg(watch_minutes) FROM timed)
