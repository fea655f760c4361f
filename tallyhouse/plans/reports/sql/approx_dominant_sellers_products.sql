WITH counted AS (
    SELECT 'seller' AS kind, seller_id AS entity_id, count(*) AS line_count FROM order_items GROUP BY ALL
    UNION ALL SELECT 'product', product_id, count(*) FROM order_items GROUP BY ALL
)
SELECT *, (sum(line_count) OVER (PARTITION BY kind))::BIGINT AS total_lines
FROM counted QUALIFY line_count * 200 >= total_lines
