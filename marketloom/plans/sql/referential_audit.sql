WITH refs(child_table, parent_table, key, is_known) AS (
    SELECT 'orders', 'customers', customer_id, customer_id IN (SELECT customer_id FROM raw_customers) FROM raw_orders
    UNION ALL
    SELECT 'order_items', 'orders', order_id, order_id IN (SELECT order_id FROM raw_orders) FROM raw_order_items
    UNION ALL
    SELECT 'payments', 'orders', order_id, order_id IN (SELECT order_id FROM raw_orders) FROM raw_payments
    UNION ALL
    SELECT 'reviews', 'orders', order_id, order_id IN (SELECT order_id FROM raw_orders) FROM raw_reviews
    UNION ALL
    SELECT 'order_items', 'products', product_id, product_id IN (SELECT product_id FROM raw_products)
    FROM raw_order_items
    UNION ALL
    SELECT 'order_items', 'sellers', seller_id, seller_id IN (SELECT seller_id FROM raw_sellers) FROM raw_order_items
    UNION ALL
    SELECT 'products', 'category_translation', product_category_name,
           product_category_name IN (SELECT product_category_name FROM raw_category_translation)
    FROM raw_products
    UNION ALL
    SELECT 'customers', 'geolocation', customer_zip_code_prefix::VARCHAR,
           customer_zip_code_prefix IN (SELECT geolocation_zip_code_prefix FROM geolocation)
    FROM raw_customers
    UNION ALL
    SELECT 'sellers', 'geolocation', seller_zip_code_prefix::VARCHAR,
           seller_zip_code_prefix IN (SELECT geolocation_zip_code_prefix FROM geolocation)
    FROM raw_sellers
), links(child_table, parent_table) AS (
    VALUES ('orders', 'customers'), ('order_items', 'orders'), ('payments', 'orders'), ('reviews', 'orders'),
           ('order_items', 'products'), ('order_items', 'sellers'), ('products', 'category_translation'),
           ('customers', 'geolocation'), ('sellers', 'geolocation')
)
SELECT links.child_table,
       links.parent_table,
       count(refs.child_table) AS n_rows,
       n_rows - count(key) AS null_keys,
       count(key) FILTER (NOT is_known) AS orphan_rows,
       count(DISTINCT key) FILTER (NOT is_known) AS orphan_keys
FROM links LEFT JOIN refs ON refs.child_table = links.child_table AND refs.parent_table = links.parent_table
GROUP BY links.child_table, links.parent_table
