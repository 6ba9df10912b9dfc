WITH transits AS (
    SELECT customer_state,
           epoch(order_delivered_customer_date - order_delivered_carrier_date) AS seconds,
           count(*) OVER (PARTITION BY customer_state ORDER BY seconds) AS no_slower,
           count(*) OVER (PARTITION BY customer_state) AS in_state
    FROM deliveries JOIN raw_customers USING (customer_id)
    WHERE order_delivered_customer_date >= order_delivered_carrier_date
), slow AS (
    SELECT customer_state, min(seconds) AS seconds FROM transits WHERE 10 * no_slower >= 9 * in_state GROUP BY ALL
)
SELECT order_id,
       customer_state,
       order_delivered_carrier_date + to_seconds(seconds) AS expected_by,
       CASE WHEN (SELECT max(order_purchase_timestamp) FROM orders) >= order_estimated_delivery_date + INTERVAL 24 HOUR
                THEN 'overdue'
            WHEN expected_by IS NULL THEN 'unknown'
            WHEN expected_by >= order_estimated_delivery_date + INTERVAL 24 HOUR THEN 'at_risk'
            ELSE 'on_track' END AS risk
FROM orders LEFT JOIN raw_customers USING (customer_id) LEFT JOIN slow USING (customer_state)
WHERE order_status = 'shipped'
  AND order_delivered_customer_date IS NULL
  AND order_delivered_carrier_date IS NOT NULL
  AND order_estimated_delivery_date IS NOT NULL
