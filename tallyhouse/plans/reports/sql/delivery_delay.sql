SELECT shipment.carrier, shipment.region, count(*) AS shipments, avg(shipment.delay_days) AS mean_delay,
       avg((shipment.delay_days >= 6)::INT) AS slow_share
FROM web_orders WHERE shipment.status = '배송완료' AND shipment.delay_days IS NOT NULL GROUP BY ALL
