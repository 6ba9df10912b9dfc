SELECT category,
       orders,
       amount::DOUBLE AS revenue,
       round((100 * amount / nullif(sum(amount) OVER (), 0))::DECIMAL(38, 9), 1)::DOUBLE AS revenue_share_pct
FROM (SELECT category, count(DISTINCT order_id) AS orders, sum(price) AS amount
      FROM sales JOIN categories USING (product_id)
      GROUP BY ALL)
ORDER BY amount DESC NULLS FIRST, category
LIMIT 10
