SELECT table_name, n_rows, n_columns
FROM (VALUES ('orders', (SELECT count(*) FROM raw_orders), 8),
             ('order_items', (SELECT count(*) FROM raw_order_items), 7),
             ('customers', (SELECT count(*) FROM raw_customers), 5),
             ('payments', (SELECT count(*) FROM raw_payments), 5),
             ('reviews', (SELECT count(*) FROM raw_reviews), 7),
             ('products', (SELECT count(*) FROM raw_products), 9),
             ('sellers', (SELECT count(*) FROM raw_sellers), 4),
             ('geolocation', (SELECT count(*) FROM raw_geolocation), 5),
             ('category_translation', (SELECT count(*) FROM raw_category_translation), 2)
     ) shapes(table_name, n_rows, n_columns)
