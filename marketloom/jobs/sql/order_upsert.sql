SELECT * EXCLUDE (update_id, updated_at),
       floor(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400)::BIGINT AS delivery_days,
       floor(epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400)::BIGINT AS delay_days,
       update_id
FROM updated_orders
