WITH monthly AS (
    SELECT date_trunc('month', started_at)::DATE AS month_start, count(DISTINCT session_id) AS sessions
    FROM web_sessions WHERE started_at IS NOT NULL GROUP BY ALL
)
SELECT *, sessions / avg(sessions) OVER (PARTITION BY year(month_start)) AS season_index FROM monthly
