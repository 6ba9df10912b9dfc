SELECT 'orders' AS table_name, count(*) AS rows_before, count(*) AS rows_after FROM raw_orders
UNION ALL SELECT 'order_items', count(*), count(*) FROM raw_order_items
UNION ALL SELECT 'customers', count(*), count(*) FROM raw_customers
UNION ALL SELECT 'payments', count(*), count(*) FROM raw_payments
UNION ALL SELECT 'reviews', count(*), count(DISTINCT order_id) FROM raw_reviews
UNION ALL SELECT 'products', count(*), count(*) FROM raw_products
UNION ALL SELECT 'sellers', count(*), count(*) FROM raw_sellers
UNION ALL SELECT 'geolocation', count(*), count(DISTINCT geolocation_zip_code_prefix) FROM raw_geolocation
