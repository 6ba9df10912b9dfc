WITH purchases AS (
    SELECT DISTINCT order_id, seller_id, order_purchase_timestamp AS purchased_at
    FROM order_items JOIN orders USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
), arrivals AS (
    SELECT DISTINCT order_id, seller_id, order_delivered_customer_date AS arrived_at, delay_days
    FROM sales
    WHERE delay_days IS NOT NULL
)
SELECT p.order_id,
       p.seller_id,
       count(arrived_at) AS prior_deliveries,
       count(*) FILTER (delay_days > 0) AS prior_late,
       avg((delay_days > 0)::INT) AS prior_late_share
FROM purchases p
LEFT JOIN arrivals a ON a.seller_id = p.seller_id AND a.order_id <> p.order_id
    AND arrived_at >= purchased_at - INTERVAL 90 DAY AND arrived_at < purchased_at
GROUP BY ALL
