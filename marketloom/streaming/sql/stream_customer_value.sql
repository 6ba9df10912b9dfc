SELECT customer_unique_id,
       min(purchased_at) AS first_purchase,
       max(purchased_at) AS last_purchase,
       count(DISTINCT order_id) AS frequency,
       sum(price)::DECIMAL(18, 2) AS monetary
FROM customer_sales
GROUP BY ALL
