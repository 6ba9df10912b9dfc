SELECT category,
       round((amount / orders)::DECIMAL(38, 9), 2)::DOUBLE AS revenue_per_order,
       round((100 * if(amount IS NULL, NULL, sum(amount) OVER (ORDER BY amount DESC NULLS FIRST, category))
              / nullif(sum(amount) OVER (), 0))::DECIMAL(38, 9), 1)::DOUBLE AS cumulative_share_pct
FROM (SELECT category, count(DISTINCT order_id) AS orders, sum(price) AS amount
      FROM sales JOIN categories USING (product_id)
      GROUP BY ALL)
ORDER BY amount DESC NULLS FIRST, category
LIMIT 10
