SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id))::INT AS position,
       product_id,
       units,
       orders,
       revenue,
       100 * revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY category), 0) AS category_share_pct
FROM (SELECT category, product_id, count(*) AS units, count(DISTINCT order_id) AS orders,
             coalesce(sum(price), 0)::DECIMAL(18, 2) AS revenue
      FROM sales JOIN categories USING (product_id)
      GROUP BY ALL)
QUALIFY position <= 10
