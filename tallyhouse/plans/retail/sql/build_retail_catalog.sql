WITH price_bands (category_no, dept_category, lowest, steps, step) AS (
    VALUES (0, 'LUXURY', 800000, 50, 120000), (1, 'FASHION', 90000, 40, 12000), (2, 'FOOD', 8000, 30, 2000),
           (3, 'ELECTRONICS', 300000, 40, 50000), (4, 'LIVING', 50000, 40, 8000), (5, 'BEAUTY', 40000, 30, 5000)
), placed AS (
    SELECT product_id, (product_id - 1) % 400 + 1 AS tenant_id, (tenant_id - 1) % 200 + 1 AS department_id,
           (department_id - 1) % 30 + 1 AS store_id
    FROM (SELECT row_number() OVER () AS product_id FROM store_products)
)
SELECT placed.*,
       store_id * 4 - 3 + ('dept_fl:' || department_id).crc32() % 4 AS floor_id,
       dept_category,
       (('pd_up:' || product_id).crc32() % steps * step + lowest)::DECIMAL(12, 2) AS unit_price,
       (unit_price * 0.01 * (('pd_cost:' || product_id).crc32() % 26 + 55))::DECIMAL(12, 2) AS cost,
       (CASE ('tn_ctr:' || tenant_id).crc32() % 3
            WHEN 0 THEN ('tn_cm:' || tenant_id).crc32() % 8 + 18
            WHEN 1 THEN ('tn_cm:' || tenant_id).crc32() % 10 + 28
            ELSE 0 END)::DECIMAL(5, 2) AS commission_rate
FROM placed JOIN price_bands ON category_no = ('dept_cat:' || department_id).crc32() % 6
