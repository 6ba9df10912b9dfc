SELECT count(delay_days) AS orders,
       count(*) FILTER (delay_days > 0) AS late_orders,
       round((100 * avg((delay_days > 0)::INT))::DECIMAL(38, 9), 1)::DOUBLE AS late_pct
FROM deliveries SEMI JOIN raw_reviews USING (order_id)
