WITH points AS (
    SELECT 'monthly_revenue' AS chart, month AS label, 0 AS merit, round_even(sum(price)::DOUBLE, 0) AS figure
    FROM sales
    WHERE month BETWEEN '2017-01' AND '2018-08'
    GROUP BY month
    UNION ALL BY NAME
    SELECT 'top_categories' AS chart, category AS label, sum(price) AS merit,
           round_even(sum(price)::DOUBLE * 10, 0) / 10 AS figure,
           100 * sum(price) / nullif(sum(sum(price)) OVER (), 0) AS share
    FROM sales JOIN categories USING (product_id)
    GROUP BY category
    UNION ALL BY NAME
    SELECT 'top_states' AS chart, customer_state AS label, sum(price) AS merit,
           round_even(sum(price)::DOUBLE, 0) AS figure
    FROM customer_sales
    GROUP BY customer_state
    UNION ALL BY NAME
    SELECT 'delay_vs_review' AS chart, delivery_bucket AS label, 0 AS merit, count(*) AS orders,
           round_even(avg(review_score) * 100, 0) / 100 AS figure, printf('%.2f', figure) AS figure_text
    FROM deliveries JOIN reviews USING (order_id)
    WHERE delivery_bucket IS NOT NULL
    GROUP BY delivery_bucket
)
SELECT chart,
       (row_number() OVER (PARTITION BY chart ORDER BY merit DESC NULLS FIRST, label NULLS LAST))::INT AS position,
       label,
       figure,
       round_even(share * 10, 0) / 10 AS share_pct,
       orders,
       figure_text
FROM points
QUALIFY position <= 10 OR chart = 'monthly_revenue'
