SELECT sale_id, district_id, net_amount, avg(net_amount) OVER district AS district_mean
FROM store_sales JOIN stores USING (store_id)
WINDOW district AS (PARTITION BY district_id)
QUALIFY net_amount * count(*) OVER district > sum(net_amount) OVER district
