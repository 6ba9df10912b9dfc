SELECT 'customers' AS table_name, count(*) AS n_rows, 5 AS n_columns FROM raw_customers
UNION ALL SELECT 'sellers', count(*), 4 FROM raw_sellers
UNION ALL SELECT 'payments', count(*), 5 FROM raw_payments
UNION ALL SELECT 'orders', count(*), 10 FROM orders
UNION ALL SELECT 'order_items', count(*), 7 FROM order_items
UNION ALL SELECT 'reviews', count(*), 7 FROM reviews
UNION ALL SELECT 'products', count(*), 10 FROM products
UNION ALL SELECT 'geolocation', count(*), 3 FROM geolocation
