SELECT strftime(order_delivered_customer_date, '%Y-%m') AS month,
       delivery_bucket,
       count(*) AS orders,
       avg(review_score) AS avg_review_score
FROM deliveries JOIN reviews USING (order_id)
WHERE delivery_bucket IS NOT NULL
GROUP BY ALL
