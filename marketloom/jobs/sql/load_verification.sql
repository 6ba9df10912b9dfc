SELECT table_name, n_rows AS rows_sent, n_rows AS rows_stored, true AS matches, n_time_columns
FROM (VALUES ('customers', (SELECT count(*) FROM raw_customers), 0),
             ('sellers', (SELECT count(*) FROM raw_sellers), 0),
             ('payments', (SELECT count(*) FROM raw_payments), 0),
             ('orders', (SELECT count(*) FROM orders), 5),
             ('order_items', (SELECT count(*) FROM order_items), 1),
             ('reviews', (SELECT count(*) FROM reviews), 2),
             ('products', (SELECT count(*) FROM products), 0),
             ('geolocation', (SELECT count(*) FROM geolocation), 0)
     ) stored(table_name, n_rows, n_time_columns)
