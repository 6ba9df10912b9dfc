SELECT customer_unique_id,
       row_number() OVER (ORDER BY monetary DESC, customer_unique_id) AS priority,
       monetary::DOUBLE AS monetary,
       recency, order_id, customer_state, category, delay_days, review_score
FROM (SELECT * FROM customer_sales
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY price DESC NULLS LAST, order_item_id) = 1)
JOIN people USING (customer_unique_id)
LEFT JOIN categories USING (product_id)
LEFT JOIN reviews USING (order_id)
WHERE segment = 'High-Value At Risk'
