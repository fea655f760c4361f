WITH opened AS (
    SELECT DISTINCT session_id, cart_status, cart_lines FROM web_sessions WHERE cart_status IS NOT NULL
), valued AS (
    SELECT cart_status, sum(quantity::BIGINT * list_price) AS worth
    FROM (SELECT cart_status, unnest(cart_lines, recursive := true) FROM opened) JOIN products USING (product_id)
    GROUP BY cart_status
)
SELECT cart_status, carts, carts / sum(carts) OVER () AS cart_share, coalesce(worth, 0)::BIGINT AS cart_value,
       cart_value / nullif(sum(worth) OVER (), 0) AS value_share
FROM (SELECT cart_status, count(*) AS carts FROM opened GROUP BY cart_status) LEFT JOIN valued USING (cart_status)
