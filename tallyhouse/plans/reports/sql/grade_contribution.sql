WITH kinds AS (
    SELECT 'member' AS kind, grade, count(*) AS members FROM shoppers GROUP BY grade
    UNION ALL VALUES ('guest', NULL, 0), ('unknown', NULL, 0)
), spending AS (
    SELECT CASE WHEN member_id IS NULL THEN 'guest' WHEN customer_id IS NULL THEN 'unknown' ELSE 'member' END AS kind,
           grade, sum(net_amount) AS spent
    FROM store_sales LEFT JOIN shoppers ON customer_id = member_id
    WHERE sale_status <> '취소' GROUP BY ALL
)
SELECT k.*, members / nullif(sum(members) OVER (), 0) AS member_share,
       coalesce(spent, 0)::DECIMAL(24, 2) AS revenue, revenue / nullif(sum(spent) OVER (), 0) AS revenue_share
FROM kinds k LEFT JOIN spending s ON s.kind = k.kind AND s.grade IS NOT DISTINCT FROM k.grade
