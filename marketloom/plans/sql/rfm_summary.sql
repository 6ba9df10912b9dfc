SELECT segment, customers, round_even(COLUMNS(* EXCLUDE (segment, customers))::DOUBLE * 10, 0) / 10
FROM (SELECT segment,
             count(*) AS customers,
             avg(recency) AS avg_recency_days,
             avg(frequency) AS avg_orders,
             sum(monetary)::DOUBLE / count(monetary) AS avg_spend,
             coalesce(sum(monetary), 0) AS total_revenue,
             100 * count(*) / sum(count(*)) OVER () AS customers_pct,
             100 * total_revenue / nullif(sum(sum(monetary)) OVER (), 0) AS revenue_pct
      FROM people
      GROUP BY segment)
