SELECT month,
       amount::DOUBLE AS revenue,
       round((100 * (amount - previous) / nullif(previous, 0))::DECIMAL(38, 9), 1)::DOUBLE AS mom_growth_pct
FROM (SELECT month, sum(price) AS amount, lag(sum(price)) OVER (ORDER BY month NULLS LAST) AS previous
      FROM sales
      GROUP BY month)
