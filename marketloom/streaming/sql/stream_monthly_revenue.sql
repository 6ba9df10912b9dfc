SELECT month, count(*) AS units, count(DISTINCT order_id) AS orders, sum(price)::DECIMAL(18, 2) AS revenue
FROM sales
WHERE month IS NOT NULL
GROUP BY month
