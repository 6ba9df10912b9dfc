WITH answers(question, label, orders, figure, merit) AS (
    SELECT 'Q1', NULL::VARCHAR, count(DISTINCT order_id), sum(price), 0 FROM customer_sales
    UNION ALL
    SELECT 'Q2', month, NULL, sum(price), 0 FROM sales GROUP BY month
    UNION ALL
    SELECT 'Q3', category, count(DISTINCT order_id), sum(price), sum(price)
    FROM sales JOIN categories USING (product_id)
    GROUP BY category
    UNION ALL
    SELECT 'Q4', customer_state, count(DISTINCT order_id), sum(price), sum(price)
    FROM customer_sales
    GROUP BY customer_state
    UNION ALL
    SELECT 'Q5', payment_type, count(DISTINCT order_id), sum(payment_value), count(DISTINCT order_id)
    FROM raw_payments
    GROUP BY payment_type
    UNION ALL
    SELECT 'Q6', delivery_bucket, count(*), round(avg(review_score)::DECIMAL(38, 9), 2), 0
    FROM deliveries JOIN reviews USING (order_id)
    WHERE delivery_bucket IS NOT NULL
    GROUP BY delivery_bucket
    UNION ALL
    SELECT 'Q7', seller_id, count(DISTINCT order_id), sum(price), sum(price)
    FROM sales JOIN raw_sellers USING (seller_id)
    GROUP BY seller_id
)
SELECT question,
       (row_number() OVER (PARTITION BY question ORDER BY merit DESC NULLS FIRST, label NULLS LAST))::INT AS position,
       label,
       orders,
       figure::DOUBLE AS figure
FROM answers
QUALIFY position <= 10 OR question IN ('Q2', 'Q5')
