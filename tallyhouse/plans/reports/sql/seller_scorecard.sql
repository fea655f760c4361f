WITH cards AS (
    SELECT seller_id, count(*) AS line_count, count(DISTINCT customer_id) AS customers,
           sum(unit_price::BIGINT * quantity - item_discount)::BIGINT AS revenue,
           count(*) FILTER (len(list_filter(return_requests, lambda r: r.status IN ('완료', '접수'))) > 0) / count(*)
               AS return_rate,
           avg(review.rating) AS mean_rating,
           avg((shipment.delay_days >= 6)::INT) FILTER (shipment.status = '배송완료') AS slow_share
    FROM order_items JOIN web_orders USING (order_id)
    WHERE '취소' NOT IN (item_status, order_status) GROUP BY seller_id
)
SELECT *, revenue::HUGEINT * count(*) OVER () > sum(revenue) OVER () AS above_average FROM cards
