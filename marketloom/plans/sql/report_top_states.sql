SELECT customer_state AS state, round_even(sum(price)::DOUBLE, 0) AS revenue
FROM customer_sales
GROUP BY customer_state
ORDER BY sum(price) DESC NULLS FIRST, state NULLS LAST
LIMIT 10
