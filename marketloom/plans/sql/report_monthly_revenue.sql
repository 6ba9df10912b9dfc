SELECT month, round_even(sum(price)::DOUBLE, 0) AS revenue
FROM sales
WHERE month BETWEEN '2017-01' AND '2018-08'
GROUP BY month
