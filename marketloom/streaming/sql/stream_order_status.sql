SELECT order_status, count(*) AS orders, count(update_id) AS updated_orders
FROM (SELECT *
      FROM (SELECT * FROM raw_order_updates UNION ALL BY NAME SELECT * FROM raw_orders)
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1)
WHERE order_status IS NOT NULL
GROUP BY order_status
