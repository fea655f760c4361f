WITH entries AS (
    SELECT product_id, dept_category, unit_price, generate_subscripts(snapshots, 1) AS entry_no,
           unnest(snapshots, recursive := true)
    FROM store_products
), kept AS (
    SELECT *, safety_qty::BIGINT - on_hand_qty AS missing
    FROM entries
    WHERE snapshot_id IS NOT NULL AND snapshot_date IS NOT NULL AND missing IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, snapshot_date ORDER BY snapshot_id DESC, entry_no DESC) = 1
)
SELECT dept_category, date_trunc('month', snapshot_date)::DATE AS snapshot_month, count(*) AS snapshots,
       count(*) FILTER (missing > 0) AS short_count, avg((missing > 0)::INT) AS short_share,
       sum(greatest(missing, 0) * unit_price)::DECIMAL(24, 2) AS shortfall_value
FROM kept GROUP BY ALL
