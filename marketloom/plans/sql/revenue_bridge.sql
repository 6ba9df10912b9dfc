WITH months AS (
    SELECT month,
           count(DISTINCT order_id) AS orders,
           count(*) AS units,
           coalesce(sum(price), 0)::DECIMAL(18, 2) AS revenue,
           count(*) / count(DISTINCT order_id) AS basket,
           revenue / count(*) AS unit_price
    FROM sales
    WHERE month IS NOT NULL
    GROUP BY month
)
SELECT * EXCLUDE (basket, unit_price),
       (revenue - lag(revenue) OVER in_time)::DECIMAL(18, 2) AS revenue_change,
       (orders - lag(orders) OVER in_time) * lag(basket * unit_price) OVER in_time AS from_orders,
       orders * (basket - lag(basket) OVER in_time) * lag(unit_price) OVER in_time AS from_basket_size,
       units * (unit_price - lag(unit_price) OVER in_time) AS from_unit_price
FROM months
WINDOW in_time AS (ORDER BY month)
