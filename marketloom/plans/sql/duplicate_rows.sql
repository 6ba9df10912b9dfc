SELECT 'orders' AS table_name, count(*) - count(DISTINCT t) AS n_duplicates FROM raw_orders t
UNION ALL SELECT 'order_items', count(*) - count(DISTINCT t) FROM raw_order_items t
UNION ALL SELECT 'customers', count(*) - count(DISTINCT t) FROM raw_customers t
UNION ALL SELECT 'payments', count(*) - count(DISTINCT t) FROM raw_payments t
UNION ALL SELECT 'reviews', count(*) - count(DISTINCT t) FROM raw_reviews t
UNION ALL SELECT 'products', count(*) - count(DISTINCT t) FROM raw_products t
UNION ALL SELECT 'sellers', count(*) - count(DISTINCT t) FROM raw_sellers t
UNION ALL SELECT 'geolocation', count(*) - count(DISTINCT t) FROM raw_geolocation t
UNION ALL SELECT 'category_translation', count(*) - count(DISTINCT t) FROM raw_category_translation t
