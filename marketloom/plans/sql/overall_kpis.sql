SELECT count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_unique_id) AS unique_customers,
       sum(price)::DOUBLE AS revenue,
       round((sum(price) / total_orders)::DECIMAL(38, 9), 2)::DOUBLE AS avg_order_value
FROM customer_sales
