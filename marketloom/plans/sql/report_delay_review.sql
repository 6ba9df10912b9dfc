SELECT delivery_bucket,
       count(*) AS orders,
       round_even(avg(review_score) * 100, 0) / 100 AS avg_review_score,
       printf('%.2f', avg_review_score) AS label
FROM deliveries JOIN reviews USING (order_id)
WHERE delivery_bucket IS NOT NULL
GROUP BY delivery_bucket
