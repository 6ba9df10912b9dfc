WITH checks AS (
    SELECT order_id, order_status, unnest([
        {rule: 'no_purchase_time', broken: order_purchase_timestamp IS NULL, gap: NULL},
        {rule: 'no_estimate', broken: order_estimated_delivery_date IS NULL, gap: NULL},
        {rule: 'delivered_without_time',
         broken: order_status = 'delivered' AND order_delivered_customer_date IS NULL, gap: NULL},
        {rule: 'time_without_delivered',
         broken: order_status IS DISTINCT FROM 'delivered' AND order_delivered_customer_date IS NOT NULL, gap: NULL},
        {rule: 'approved_before_purchase', broken: NULL, gap: epoch(order_purchase_timestamp - order_approved_at)},
        {rule: 'carrier_before_approved', broken: NULL, gap: epoch(order_approved_at - order_delivered_carrier_date)},
        {rule: 'delivered_before_carrier',
         broken: NULL, gap: epoch(order_delivered_carrier_date - order_delivered_customer_date)},
        {rule: 'delivered_before_purchase',
         broken: NULL, gap: epoch(order_purchase_timestamp - order_delivered_customer_date)}
    ], recursive := true)
    FROM orders
)
SELECT order_id, rule, order_status, gap::BIGINT AS seconds_early FROM checks WHERE broken OR gap > 0
