SELECT updated_at::DATE AS day,
       order_status,
       count(DISTINCT update_id) FILTER (exported_at <= updated_at + INTERVAL 24 HOUR) AS updates,
       count(DISTINCT update_id) FILTER (exported_at > updated_at + INTERVAL 24 HOUR) AS late_updates
FROM raw_order_updates
GROUP BY ALL
