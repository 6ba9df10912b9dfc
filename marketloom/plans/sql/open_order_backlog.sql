WITH spans AS (
    SELECT order_purchase_timestamp::DATE AS placed_on,
           coalesce(order_delivered_customer_date::DATE, DATE '9999-12-31') AS closed_on,
           order_estimated_delivery_date::DATE AS due_on
    FROM orders
    WHERE order_purchase_timestamp IS NOT NULL
      AND (order_delivered_customer_date IS NOT NULL
           OR order_status IN ('created', 'approved', 'processing', 'shipped'))
), calendar AS (
    SELECT unnest(generate_series(min(placed_on), max(placed_on), INTERVAL 1 DAY))::DATE AS day FROM spans
)
SELECT day,
       count(*) FILTER (placed_on = day) AS placed,
       count(*) FILTER (closed_on > day) AS open_orders,
       count(*) FILTER (closed_on > day AND due_on < day) AS overdue_orders
FROM calendar JOIN spans ON placed_on <= day
GROUP BY day
