SELECT category,
       count(punctual) AS on_time_orders,
       count(late) AS late_orders,
       avg(punctual) AS on_time_score,
       avg(late) AS late_score,
       avg(punctual) - avg(late) AS score_gap,
       sqrt(var_samp(punctual) / count(punctual) + var_samp(late) / count(late)) AS gap_std_error
FROM (SELECT DISTINCT order_id, category,
                      if(delay_days > 0, NULL, review_score) AS punctual, if(delay_days > 0, review_score, NULL) AS late
      FROM sales JOIN categories USING (product_id) JOIN reviews USING (order_id)
      WHERE delay_days IS NOT NULL AND review_score IS NOT NULL)
GROUP BY category
