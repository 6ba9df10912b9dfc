SELECT table_name, column_name, n_nulls
FROM (
    SELECT 'orders' AS table_name, count(*) - count(COLUMNS(*)) FROM raw_orders
    UNION ALL BY NAME SELECT 'order_items' AS table_name, count(*) - count(COLUMNS(*)) FROM raw_order_items
    UNION ALL BY NAME SELECT 'customers' AS table_name, count(*) - count(COLUMNS(*)) FROM raw_customers
    UNION ALL BY NAME SELECT 'payments' AS table_name, count(*) - count(COLUMNS(*)) FROM raw_payments
    UNION ALL BY NAME SELECT 'reviews' AS table_name, count(*) - count(COLUMNS(*)) FROM raw_reviews
    UNION ALL BY NAME SELECT 'products' AS table_name, count(*) - count(COLUMNS(*)) FROM raw_products
    UNION ALL BY NAME SELECT 'sellers' AS table_name, count(*) - count(COLUMNS(*)) FROM raw_sellers
    UNION ALL BY NAME SELECT 'geolocation' AS table_name, count(*) - count(COLUMNS(*)) FROM raw_geolocation
    UNION ALL BY NAME
    SELECT 'category_translation' AS table_name, count(*) - count(COLUMNS(*)) FROM raw_category_translation
    UNION ALL BY NAME SELECT 'products_clean' AS table_name, count(*) - count(COLUMNS(*)) FROM products
) UNPIVOT (n_nulls FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
WHERE n_nulls > 0
