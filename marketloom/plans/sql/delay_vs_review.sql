SELECT delivery_bucket, count(*) AS orders, round(avg(review_score)::DECIMAL(38, 9), 2)::DOUBLE AS avg_review_score
FROM deliveries JOIN reviews USING (order_id)
WHERE delivery_bucket IS NOT NULL
GROUP BY ALL
