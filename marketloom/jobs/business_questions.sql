/*
 The seven standing business questions, in Spark SQL over the stored cleaned tables.

 Revenue is the sum of item prices of delivered orders; freight is left out.
 Items and payments are summed per order before any join; after that, orders are counted as rows.
 round(x * 1000 DIV n, -1) / 1000 is x / n to two decimals, rounded exactly once.
*/

-- Q1: How big is the business?
WITH order_totals AS (
    SELECT order_id, sum(price) AS amount FROM order_items GROUP BY order_id
), people AS (
    SELECT customer_unique_id, count(*) AS placed, sum(amount) AS spend
    FROM order_totals JOIN orders USING (order_id) JOIN customers USING (customer_id)
    WHERE order_status = 'delivered'
    GROUP BY customer_unique_id
)
SELECT zeroifnull(sum(placed)) AS total_orders,
       count(customer_unique_id) AS unique_customers,
       double(sum(spend)) AS revenue,
       round(sum(spend) * 1000 DIV sum(placed), -1) / 1000 AS avg_order_value
FROM people;

-- Q2: How does revenue move from one month with sales to the next?
WITH order_totals AS (
    SELECT order_id, sum(price) AS amount FROM order_items GROUP BY order_id
), months AS (
    SELECT trunc(date(order_purchase_timestamp), 'month') AS first_day, sum(amount) AS amount
    FROM order_totals JOIN orders USING (order_id)
    WHERE order_status = 'delivered'
    GROUP BY first_day
), steps AS (
    SELECT *, lag(amount) OVER (ORDER BY first_day NULLS LAST) AS previous FROM months
)
SELECT left(string(first_day), 7) AS month,
       double(amount) AS revenue,
       round((amount - previous) * 100 * 100 DIV nullifzero(previous), -1) / 100 AS mom_growth_pct
FROM steps
ORDER BY month NULLS LAST;

-- Q3: Which ten categories earn most, and what share of everything is that?
WITH order_products AS (
    SELECT order_id, product_id, sum(price) AS amount FROM order_items GROUP BY ALL
), order_lines AS (
    SELECT order_id, product_category_name_english AS category, sum(amount) AS amount
    FROM order_products JOIN products USING (product_id)
    GROUP BY ALL
), categories AS (
    SELECT category, count(*) AS orders, sum(amount) AS amount
    FROM order_lines JOIN orders USING (order_id)
    WHERE order_status = 'delivered'
    GROUP BY category
), with_total AS (
    SELECT *, sum(amount) OVER () AS total FROM categories
)
SELECT category,
       orders,
       double(amount) AS revenue,
       round(amount * 100 * 100 DIV nullifzero(total), -1) / 100 AS revenue_share_pct
FROM with_total
ORDER BY amount DESC NULLS FIRST, category
LIMIT 10;

-- Q4: In which ten states do customers spend most?
WITH order_totals AS (
    SELECT order_id, sum(price) AS amount FROM order_items GROUP BY order_id
)
SELECT customer_state, count(*) AS orders, double(sum(amount)) AS revenue
FROM order_totals JOIN orders USING (order_id) JOIN customers USING (customer_id)
WHERE order_status = 'delivered'
GROUP BY customer_state
ORDER BY sum(amount) DESC NULLS FIRST, customer_state NULLS LAST
LIMIT 10;

-- Q5: How do customers pay? Every payment counts, whatever became of its order.
WITH order_parts AS (
    SELECT order_id,
           payment_type,
           sum(payment_value) AS amount,
           sum(payment_installments) AS installments,
           count(payment_installments) AS plans
    FROM payments
    GROUP BY ALL
)
SELECT payment_type,
       count(order_id) AS orders,
       double(sum(amount)) AS total_value,
       round(sum(installments) * 100 DIV nullifzero(sum(plans)), -1) / 100 AS avg_installments
FROM order_parts
GROUP BY payment_type
ORDER BY orders DESC, payment_type NULLS LAST;

-- Q6: What does a late delivery do to the review? The three labels are the reports' delay buckets.
SELECT CASE WHEN delay_days <= 0 THEN '1. On time / early'
            WHEN delay_days <= 7 THEN '2. Late 1-7 days'
            WHEN delay_days > 7 THEN '3. Late 8+ days' END AS delivery_bucket,
       count(*) AS orders,
       round(sum(review_score) * 1000 DIV nullifzero(count(review_score)), -1) / 1000 AS avg_review_score
FROM reviews JOIN orders USING (order_id)
WHERE order_status = 'delivered' AND delay_days IS NOT NULL
GROUP BY delivery_bucket
ORDER BY delivery_bucket;

-- Q7: Who are the ten biggest sellers, and how are the units they sold reviewed?
WITH shipments AS (
    SELECT order_id, seller_id, count(*) AS units, sum(price) AS amount FROM order_items GROUP BY ALL
), seller_totals AS (
    SELECT seller_id,
           count(*) AS orders,
           sum(amount) AS amount,
           sum(units * review_score) AS points,
           sum(units) FILTER (WHERE review_score IS NOT NULL) AS scored_units
    FROM shipments JOIN orders USING (order_id) LEFT JOIN reviews USING (order_id)
    WHERE order_status = 'delivered'
    GROUP BY seller_id
)
SELECT seller_id,
       seller_state,
       orders,
       double(amount) AS revenue,
       round(points * 1000 DIV scored_units, -1) / 1000 AS avg_review
FROM seller_totals JOIN sellers USING (seller_id)
ORDER BY amount DESC NULLS FIRST, seller_id
LIMIT 10;
