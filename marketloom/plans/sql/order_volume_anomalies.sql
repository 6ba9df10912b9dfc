WITH daily AS (
    SELECT customer_state, order_purchase_timestamp::DATE AS day, count(*) AS placed
    FROM orders JOIN raw_customers USING (customer_id)
    WHERE customer_state IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT customer_state, unnest(generate_series(min(day), (SELECT max(day) FROM daily), INTERVAL 1 DAY))::DATE AS day
    FROM daily GROUP BY customer_state
), baselines AS (
    SELECT customer_state, day, coalesce(placed, 0) AS orders,
           median(coalesce(placed, 0)::DOUBLE) OVER past AS expected,
           mad(coalesce(placed, 0)::DOUBLE) OVER past AS deviation
    FROM calendar LEFT JOIN daily USING (customer_state, day)
    WINDOW past AS (PARTITION BY customer_state, dayofweek(day) ORDER BY day ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER past = 8
)
SELECT customer_state, day, orders, expected,
       (orders - expected) / greatest(1.4826 * deviation, sqrt(expected), 1) AS score,
       CASE WHEN score > 3.5 THEN 'spike' WHEN score < -3.5 THEN 'drop' ELSE 'normal' END AS finding
FROM baselines
