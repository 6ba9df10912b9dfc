SELECT month,
       delivery_bucket,
       count(*) AS orders,
       avg(epoch(order_approved_at - purchased_at)) / 3600 AS avg_approval_hours,
       avg(epoch(order_delivered_carrier_date - order_approved_at)) / 3600 AS avg_handling_hours,
       avg(epoch(order_delivered_customer_date - order_delivered_carrier_date)) / 3600 AS avg_transit_hours
FROM deliveries
WHERE delay_days IS NOT NULL
  AND order_approved_at BETWEEN purchased_at AND order_delivered_carrier_date
  AND order_delivered_carrier_date <= order_delivered_customer_date
GROUP BY ALL
