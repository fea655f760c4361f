WITH months AS (
    SELECT tenant_id, date_trunc('month', sold_at)::DATE AS month_start, count(DISTINCT sale_id) AS sale_count,
           coalesce(sum(quantity::DECIMAL(24, 0) * unit_price - line_discount), 0)::DECIMAL(24, 2) AS net_sales
    FROM store_sales LEFT JOIN sale_items USING (sale_id) WHERE sale_status = '정상' GROUP BY ALL
), draws AS (
    SELECT *, ('tn_ctr:' || tenant_id).crc32() % 3 AS kind, ('tn_cm:' || tenant_id).crc32() AS draw FROM months
), terms AS (
    SELECT *, [18 + draw % 8, 28 + draw % 10, 0][kind + 1]::INT AS rate FROM draws
)
SELECT tenant_id, month_start, ['직매입', '특정매입', '임대'][kind + 1] AS contract_type,
       rate::DECIMAL(5, 2) AS commission_rate, sale_count, net_sales,
       round(net_sales * rate * 0.01)::DECIMAL(24, 2) AS commission, (net_sales - commission)::DECIMAL(24, 2) AS payout
FROM terms
