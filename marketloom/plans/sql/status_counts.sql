SELECT order_status, count(*) AS count FROM raw_orders WHERE order_status IS NOT NULL GROUP BY ALL
