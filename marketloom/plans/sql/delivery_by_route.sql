SELECT seller_state,
       customer_state,
       count(*) AS orders,
       count(*) FILTER (delay_days > 0) AS late_orders,
       avg(delivery_days) AS avg_days,
       quantile_cont(delivery_days::DOUBLE, 0.5) AS median_days,
       quantile_cont(delivery_days::DOUBLE, 0.9) AS p90_days
FROM (SELECT DISTINCT order_id, seller_state, customer_state, delivery_days, delay_days
      FROM customer_sales JOIN raw_sellers USING (seller_id)
      WHERE delivery_days IS NOT NULL AND delay_days IS NOT NULL)
GROUP BY ALL
