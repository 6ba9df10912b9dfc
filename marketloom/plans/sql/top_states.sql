SELECT customer_state, count(DISTINCT order_id) AS orders, sum(price)::DOUBLE AS revenue
FROM customer_sales
GROUP BY ALL
ORDER BY revenue DESC NULLS FIRST, customer_state NULLS LAST
LIMIT 10
