SELECT *
FROM (SELECT order_id,
             if(order_status = 'delivered', 'delivered_late', 'overdue') AS alert,
             floor(epoch(if(order_status = 'delivered', order_delivered_customer_date,
                            (SELECT max(updated_at) FROM winning_updates))
                         - order_estimated_delivery_date) / 86400)::BIGINT AS days_late
      FROM winning_updates
      WHERE order_status IN ('delivered', 'created', 'approved', 'processing', 'shipped'))
WHERE days_late > 0
