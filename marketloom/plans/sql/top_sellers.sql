SELECT seller_id,
       seller_state,
       count(DISTINCT order_id) AS orders,
       sum(price)::DOUBLE AS revenue,
       round(avg(review_score)::DECIMAL(38, 9), 2)::DOUBLE AS avg_review
FROM sales JOIN raw_sellers USING (seller_id) LEFT JOIN reviews USING (order_id)
GROUP BY ALL
ORDER BY revenue DESC NULLS FIRST, seller_id
LIMIT 10
