SELECT category,
       round_even(amount::DOUBLE * 10, 0) / 10 AS revenue,
       round_even(100 * amount / nullif(total, 0) * 10, 0) / 10 AS share_pct
FROM (SELECT category, sum(price) AS amount, sum(sum(price)) OVER () AS total
      FROM sales JOIN categories USING (product_id)
      GROUP BY category)
ORDER BY amount DESC NULLS FIRST, category
LIMIT 10
