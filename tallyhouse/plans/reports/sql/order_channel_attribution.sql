WITH sessions AS (
    SELECT * FROM web_sessions WHERE customer_id IS NOT NULL AND started_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, started_at ORDER BY session_id DESC) = 1
)
SELECT order_id, total_amount::BIGINT AS revenue, session_id, s.channel, device,
       date_sub('second', started_at, ordered_at) AS lag_seconds
FROM (SELECT * FROM web_orders WHERE order_status <> '취소') AS o
ASOF LEFT JOIN sessions AS s ON o.customer_id = s.customer_id AND ordered_at >= started_at
