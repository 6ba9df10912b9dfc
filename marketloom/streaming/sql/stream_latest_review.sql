SELECT order_id, review_id, review_score, review_answer_timestamp, n_reviews
FROM reviews
JOIN (SELECT order_id, count(DISTINCT review_id) AS n_reviews FROM raw_reviews GROUP BY ALL) USING (order_id)
