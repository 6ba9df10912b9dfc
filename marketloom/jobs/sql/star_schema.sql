SELECT order_id, order_item_id, order_status, order_purchase_timestamp::DATE AS purchase_date,
       customer_unique_id, customer_state, category, seller_state, price, freight_value
FROM order_items
JOIN orders USING (order_id)
LEFT JOIN raw_customers USING (customer_id)
LEFT JOIN categories USING (product_id)
LEFT JOIN raw_sellers USING (seller_id)
