WITH counts AS (
    SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id
)
SELECT product_pairs.*,
       a.orders AS orders_a,
       b.orders AS orders_b,
       orders_both * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders * b.orders) AS lift
FROM product_pairs JOIN counts a ON a.product_id = product_a JOIN counts b ON b.product_id = product_b
