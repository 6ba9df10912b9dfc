SELECT grouping(month, customer_state, category)::INT AS level,
       month,
       customer_state,
       category,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_unique_id) AS customers,
       coalesce(sum(price), 0)::DECIMAL(18, 2) AS revenue
FROM customer_sales JOIN categories USING (product_id)
GROUP BY CUBE (month, customer_state, category)
HAVING count(*) > 0
