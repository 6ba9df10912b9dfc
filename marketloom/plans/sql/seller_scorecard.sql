SELECT seller_id,
       seller_state,
       count(DISTINCT order_id) AS orders,
       coalesce(sum(price), 0)::DECIMAL(18, 2) AS revenue,
       count(DISTINCT order_id) FILTER (delay_days > 0) AS late_orders,
       count(DISTINCT order_id) FILTER (order_delivered_carrier_date > shipping_limit_date) AS missed_handovers,
       count(DISTINCT order_id) FILTER (review_score <= 2) AS low_reviews,
       avg(review_score) AS avg_review,
       rank() OVER (PARTITION BY seller_state ORDER BY revenue DESC) AS state_rank
FROM sales JOIN raw_sellers USING (seller_id) LEFT JOIN reviews USING (order_id)
GROUP BY seller_id, seller_state
