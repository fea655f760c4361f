WITH districts AS (
    SELECT district_id, count(*) FILTER (sale_status = '정상') AS sale_count
    FROM stores LEFT JOIN store_sales USING (store_id) GROUP BY ALL
)
SELECT *, avg(sale_count) OVER () AS mean_count FROM districts QUALIFY sale_count > mean_count
