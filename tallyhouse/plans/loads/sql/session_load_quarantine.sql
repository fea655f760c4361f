WITH judged AS (
    SELECT session_id,
           CASE WHEN device IS NULL THEN ['device', 'missing']
                WHEN length(device) > 10 THEN ['device', 'too_long']
                WHEN channel IS NULL THEN ['channel', 'missing']
                WHEN length(channel) > 10 THEN ['channel', 'too_long']
                WHEN started_at IS NULL THEN ['started_at', 'missing']
                WHEN duration_sec IS NULL THEN ['duration_sec', 'missing']
                WHEN is_bounce IS NULL THEN ['is_bounce', 'missing']
                WHEN did_order IS NULL THEN ['did_order', 'missing'] END AS failure
    FROM web_sessions
)
SELECT session_id, count(*) AS copies, failure IS NULL AS loaded, failure[1] AS failed_column, failure[2] AS reason
FROM judged GROUP BY session_id, failure
