SELECT product_id,
       revenue,
       position,
       100 * held / total AS cumulative_share_pct,
       CASE WHEN (held - revenue) / total < 0.8 THEN 'A'
            WHEN (held - revenue) / total < 0.95 THEN 'B'
            WHEN total IS NOT NULL THEN 'C' END AS revenue_class
FROM (SELECT product_id,
             coalesce(sum(price), 0)::DECIMAL(18, 2) AS revenue,
             row_number() OVER (ORDER BY revenue DESC, product_id) AS position,
             sum(revenue) OVER (ORDER BY revenue DESC, product_id) AS held,
             nullif(sum(revenue) OVER (), 0) AS total
      FROM sales
      GROUP BY product_id)
