WITH cells AS (
    SELECT year(ordered_at)::INT AS order_year, middle.parent_id AS root_id, sum(quantity) AS sold,
           sum(unit_price::BIGINT * quantity - item_discount) AS earned
    FROM order_items
    JOIN web_orders USING (order_id)
    LEFT JOIN products USING (product_id)
    LEFT JOIN categories leaf USING (category_id)
    LEFT JOIN categories middle ON middle.category_id = leaf.parent_id
    WHERE '취소' NOT IN (item_status, order_status) GROUP BY ALL
), grid AS (
    SELECT unnest((SELECT list(DISTINCT order_year) FROM cells)) AS order_year, root_id
    FROM (SELECT DISTINCT root_id FROM cells)
), shares AS (
    SELECT g.*, coalesce(sold, 0)::BIGINT AS units, coalesce(earned, 0)::BIGINT AS revenue,
           revenue / nullif(sum(earned) OVER (PARTITION BY g.order_year), 0) AS share
    FROM grid g LEFT JOIN cells c ON c.order_year = g.order_year AND c.root_id IS NOT DISTINCT FROM g.root_id
)
SELECT later.*, later.share - earlier.share AS share_change
FROM shares later
LEFT JOIN shares earlier
    ON earlier.order_year = later.order_year - 1 AND earlier.root_id IS NOT DISTINCT FROM later.root_id
