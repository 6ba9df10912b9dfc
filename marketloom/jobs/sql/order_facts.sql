SELECT order_id, order_status, customer_unique_id, customer_state,
       coalesce(n_items, 0) AS n_items, coalesce(n_sellers, 0) AS n_sellers, item_value, freight_value,
       coalesce(n_payments, 0) AS n_payments, paid_value, delay_days, review_score
FROM orders
LEFT JOIN raw_customers USING (customer_id)
LEFT JOIN reviews USING (order_id)
LEFT JOIN (SELECT order_id, count(*) AS n_items, count(DISTINCT seller_id) AS n_sellers,
                  sum(price)::DECIMAL(18, 2) AS item_value, sum(freight_value)::DECIMAL(18, 2) AS freight_value
           FROM order_items
           GROUP BY order_id) USING (order_id)
LEFT JOIN (SELECT order_id, count(*) AS n_payments, sum(payment_value)::DECIMAL(18, 2) AS paid_value
           FROM raw_payments
           GROUP BY order_id) USING (order_id)
