-- The cleaned tables and the shared definitions as DuckDB views over the raw tables.
WITH typed_orders AS (
    SELECT order_id, customer_id, order_status, COLUMNS('^order_.*(timestamp|_at|date)$')::TIMESTAMP FROM raw_orders
), orders AS (
    SELECT *,
           floor(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400)::BIGINT AS delivery_days,
           floor(epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400)::BIGINT AS delay_days
    FROM typed_orders
), order_items AS (
    SELECT * REPLACE (shipping_limit_date::TIMESTAMP AS shipping_limit_date) FROM raw_order_items
), reviews AS (
    SELECT * REPLACE (review_creation_date::TIMESTAMP AS review_creation_date,
                      review_answer_timestamp::TIMESTAMP AS review_answer_timestamp)
    FROM raw_reviews
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY review_answer_timestamp::TIMESTAMP DESC NULLS FIRST, review_id DESC) = 1
), products AS (
    SELECT raw_products.* RENAME (product_name_lenght AS product_name_length,
                                  product_description_lenght AS product_description_length),
           coalesce(product_category_name_english, product_category_name, 'unknown') AS product_category_name_english
    FROM raw_products LEFT JOIN raw_category_translation USING (product_category_name)
), geolocation AS (
    SELECT geolocation_zip_code_prefix,
           avg(geolocation_lat) FILTER (NOT isnan(geolocation_lat)) AS geolocation_lat,
           avg(geolocation_lng) FILTER (NOT isnan(geolocation_lng)) AS geolocation_lng
    FROM raw_geolocation
    WHERE geolocation_zip_code_prefix IS NOT NULL
    GROUP BY ALL
), categories AS (
    SELECT product_id, product_category_name_english AS category FROM products
), deliveries AS (
    SELECT *,
           order_purchase_timestamp AS purchased_at,
           strftime(order_purchase_timestamp, '%Y-%m') AS month,
           -- The reports' three delay buckets.
           CASE WHEN delay_days <= 0 THEN '1. On time / early'
                WHEN delay_days <= 7 THEN '2. Late 1-7 days'
                WHEN delay_days > 7 THEN '3. Late 8+ days' END AS delivery_bucket
    FROM orders
    WHERE order_status = 'delivered'
), sales AS (
    SELECT * FROM order_items JOIN deliveries USING (order_id)
), customer_sales AS (
    SELECT * FROM sales JOIN raw_customers USING (customer_id)
), dated_orders AS (
    SELECT *,
           row_number() OVER (PARTITION BY customer_unique_id ORDER BY purchased_at, order_id) AS nth,
           lead(purchased_at) OVER (PARTITION BY customer_unique_id ORDER BY purchased_at, order_id) AS next_purchase,
           max(purchased_at) OVER () AS latest_purchase
    FROM deliveries JOIN raw_customers USING (customer_id)
    WHERE purchased_at IS NOT NULL AND order_id IN (SELECT order_id FROM order_items)
), histories AS (
    -- People are segmented on all their sales ('now') and on those before March 2018 ('earlier').
    SELECT period, customer_unique_id,
           max(purchased_at) AS last_purchase, count(DISTINCT order_id) AS frequency, sum(price) AS monetary,
           floor(epoch(max(max(purchased_at)) OVER (PARTITION BY period) - max(purchased_at)) / 86400)::BIGINT + 1
               AS recency
    FROM (SELECT *, unnest(['now', if(purchased_at < DATE '2018-03-01', 'earlier', NULL)]) AS period
          FROM customer_sales)
    WHERE period IS NOT NULL
    GROUP BY period, customer_unique_id
), scored AS (
    -- A value lies above the interpolated edge of share p if more than p * (n - 1) values are below it.
    SELECT *,
           if(recency IS NULL, NULL, 6 - greatest(1, ceil(5 * (rank() OVER (everyone ORDER BY recency) - 1)
               / greatest(count(recency) OVER everyone - 1, 1))))::INT AS R,
           if(monetary IS NULL, NULL, greatest(1, ceil(5 * (rank() OVER (everyone ORDER BY monetary) - 1)
               / greatest(count(monetary) OVER everyone - 1, 1))))::INT AS M
    FROM histories
    WINDOW everyone AS (PARTITION BY period)
), segmentations AS (
    SELECT *,
           -- The six customer segments; the first rule that holds wins.
           CASE WHEN frequency >= 2 AND R >= 4 THEN 'Champions'
                WHEN frequency >= 2 THEN 'Loyal'
                WHEN R >= 4 THEN 'Recent One-Time'
                WHEN M >= 4 THEN 'High-Value At Risk'
                WHEN R <= 2 THEN 'Lost'
                ELSE 'Need Attention' END AS segment
    FROM scored
), people AS (
    SELECT * EXCLUDE (period) FROM segmentations WHERE period = 'now'
), baskets AS (
    SELECT DISTINCT order_id, product_id FROM sales
), product_pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
    HAVING count(*) > 1
), winning_updates AS (
    SELECT order_id, customer_id, order_status,
           TRY_CAST(COLUMNS('^order_.*(timestamp|_at|date)$') AS TIMESTAMP), update_id, updated_at
    FROM raw_order_updates
    -- Time text is valid if it is the way in which its own time is written.
    WHERE len(list_filter(
        [order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
         order_delivered_customer_date, order_estimated_delivery_date],
        lambda t: t IS NOT NULL AND NOT coalesce(
            t IN (strftime(TRY_CAST(t AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'),
                  strftime(TRY_CAST(t AS TIMESTAMP), '%Y-%m-%d')),
            false))) = 0
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
), updated_orders AS (
    SELECT * FROM winning_updates
    UNION ALL BY NAME
    SELECT * FROM typed_orders ANTI JOIN winning_updates USING (order_id)
), missing_markers AS (
    -- What spreadsheets and data tools write into CSV for a missing value.
    SELECT unnest(['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA',
                   '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']) AS marker
), file_fields AS (
    SELECT file_name,
           list_transform(
               list_transform(regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                              lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)),
               lambda f: if(list_contains(markers, f), NULL, f)) AS fields
    FROM (SELECT file_name,
                 (SELECT list(marker) FROM missing_markers) AS markers,
                 unnest(regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\r\n])+')[2:]) AS record
          FROM raw_review_files)
), file_records AS (
    SELECT file_name, fields[1] AS review_id, fields[2] AS order_id,
           TRY_CAST(TRY_CAST(fields[3] AS DOUBLE) AS INT) AS review_score,
           fields[4] AS review_comment_title, fields[5] AS review_comment_message,
           TRY_CAST(fields[6] AS TIMESTAMP) AS review_creation_date,
           TRY_CAST(fields[7] AS TIMESTAMP) AS review_answer_timestamp,
           coalesce(
               len(fields) = 7 AND review_id IS NOT NULL AND order_id IS NOT NULL
               AND (fields[3] IS NULL OR TRY_CAST(fields[3] AS DOUBLE) IN (1, 2, 3, 4, 5))
               AND (fields[6] IS NULL OR fields[6] IN (strftime(review_creation_date, '%Y-%m-%d %H:%M:%S'),
                                                       strftime(review_creation_date, '%Y-%m-%d')))
               AND (fields[7] IS NULL OR fields[7] IN (strftime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S'),
                                                       strftime(review_answer_timestamp, '%Y-%m-%d'))),
               false) AS is_sound
    FROM file_fields
)
